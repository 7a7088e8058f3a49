"""Hand-worked rows, run through the jobs as they are started, up to the tables they write."""

import datetime as dt
import tempfile
from decimal import Decimal

from tillbook.operators.snapshots import latest_version
from tillbook.plans import jobs
from tillbook.session import job_folder
from tillbook.sources.schemas import TABLE_SCHEMAS


def _shop(spark, **tables):
    """A folder of tables whose rows name only the columns that matter; the others are NULL."""
    folder = tempfile.mkdtemp(prefix="tillbook-tables-")
    for name, rows in tables.items():
        schema = TABLE_SCHEMAS[name]
        full = [tuple(row.get(c) for c in schema.fieldNames()) for row in rows]
        spark.createDataFrame(full, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _written(spark, job, folder, table, *columns):
    path = f"{latest_version(spark, job_folder(spark, job, folder))}/{table}"
    return sorted(tuple(r) for r in spark.read.parquet(path).select(*columns).collect())


def test_unsold_products_leave_the_written_catalog_and_stocks(spark):
    folder = _shop(
        spark,
        products=[{"product_id": p} for p in (1, 2, 3)],
        stocks=[{"store_id": 1, "product_id": p, "quantity": 5} for p in (1, 2, 3, 4)],
        order_items=[{"order_id": 1, "product_id": 2, "quantity": 1}],
        discontinue_requests=[{"request_id": r, "product_id": p} for r, p in ((1, 1), (2, 2), (3, 1), (4, 4))],
    )
    outcomes = jobs.discontinue_if_unsold(spark, folder)
    assert sorted((r.request_id, r.line_count) for r in outcomes.collect()) == [(1, 0), (2, 1), (3, 0), (4, 0)]
    assert _written(spark, "discontinue_if_unsold", folder, "products", "product_id") == [(2,), (3,)]
    assert _written(spark, "discontinue_if_unsold", folder, "stocks", "product_id", "quantity") == [(2, 5), (3, 5)]


def test_a_batch_with_a_used_category_deletes_none_of_its_own(spark):
    folder = _shop(
        spark,
        categories=[{"category_id": c, "category_name": str(c)} for c in (1, 2, 3, 4)],
        products=[{"product_id": 1, "category_id": 1}, {"product_id": 2}],
        category_deletes=[{"request_id": r, "batch_id": b, "category_id": c} for r, b, c in ((1, 1, 1), (2, 1, 2), (3, 2, 3), (4, 2, 9))],
    )
    outcomes = jobs.guarded_category_delete(spark, folder)
    assert sorted((r.request_id, r.deleted) for r in outcomes.collect()) == [(1, False), (2, False), (3, True), (4, True)]
    assert _written(spark, "guarded_category_delete", folder, "categories", "category_id") == [(1,), (2,), (4,)]


def test_orders_taken_at_another_store(spark):
    day = dt.date(2025, 5, 1)
    order = lambda i, staff, store: {"order_id": i, "staff_id": staff, "store_id": store, "order_date": day}
    folder = _shop(
        spark,
        staff=[{"staff_id": 1, "store_id": 1}, {"staff_id": 2}],
        store_orders=[order(1, 1, 1), order(2, 1, 2), order(2, 1, 2), order(3, 2, 1), order(4, 9, 1), order(5, None, 1)],
    )
    assert [tuple(r) for r in jobs.staff_store_mismatch(spark, folder).collect()] == [(2, 1, day, 2, 1)]


def test_edits_of_one_minute_form_a_burst(spark):
    at = lambda minute, second: dt.datetime(2025, 5, 1, 12, minute, second)
    edit = lambda i, product, time: {"edit_id": i, "product_id": product, "list_price": Decimal(i), "edited_at": time}
    edits = [edit(1, 7, at(0, 0)), edit(2, 7, at(0, 59)), edit(3, 7, at(1, 0)), edit(3, 7, at(1, 0)), edit(4, 8, at(0, 30))]
    found = jobs.price_update_burst(spark, _shop(spark, price_edits=edits))
    assert sorted((r.edit_id, r.burst_minute, r.edits_in_burst) for r in found.collect()) == [(1, at(0, 0), 2), (2, at(0, 0), 2)]
