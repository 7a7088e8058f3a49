"""Resumable jobs: a run interrupted after part of the requests and then resumed gives the
same outcomes and stocks as one uninterrupted run, with no request applied twice."""

import datetime as dt
import glob
import os
import shutil
import tempfile
from decimal import Decimal

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tillbook.operators.snapshots import committed_versions, latest_version
from tillbook.plans import jobs
from tillbook.session import job_folder
from tillbook.sources.schemas import TABLE_SCHEMAS


def _copy_tables(src: str) -> str:
    folder = tempfile.mkdtemp(prefix="tillbook-tables-")
    for path in glob.glob(f"{src}/*.parquet"):
        name = os.path.basename(path)
        if name[:-8] in {"restock_requests", "stocks"}:
            shutil.copyfile(path, f"{folder}/{name}")
    return folder


@pytest.mark.parametrize("job", ["restock_existing", "restock_upsert"])
def test_resume_after_stop_equals_one_run(spark, odd_dir, job):
    requests = pq.read_table(f"{odd_dir}/restock_requests.parquet")
    cut = sorted(requests.column("request_id").to_pylist())[len(requests) // 2]

    interrupted = _copy_tables(odd_dir)
    pq.write_table(requests.filter(pc.less_equal(requests["request_id"], cut)), f"{interrupted}/restock_requests.parquet")
    getattr(jobs, job)(spark, interrupted).count()
    pq.write_table(requests, f"{interrupted}/restock_requests.parquet")
    resumed = getattr(jobs, job)(spark, interrupted)

    whole = getattr(jobs, job)(spark, _copy_tables(odd_dir))
    assert sorted(resumed.collect()) == sorted(whole.collect())
    assert resumed.count() == requests.num_rows

    folder = job_folder(spark, job, interrupted)
    assert len(committed_versions(spark, folder)) == 2
    final_stocks = spark.read.parquet(f"{latest_version(spark, folder)}/stocks")
    uninterrupted = getattr(jobs, f"{job}_stocks")(spark, odd_dir)
    assert sorted(final_stocks.collect()) == sorted(uninterrupted.select(*final_stocks.columns).collect())


def _write(rows, schema, spark, folder, name):
    """Write a table as one file, so it can be replaced."""
    pq.write_table(spark.createDataFrame(rows, schema).toArrow(), f"{folder}/{name}.parquet")


@pytest.mark.parametrize("job", ["restock_existing", "restock_upsert"])
def test_a_late_request_with_a_lower_id_is_applied(spark, job):
    folder = tempfile.mkdtemp(prefix="tillbook-tables-")
    _write([(1, 1, 10)], TABLE_SCHEMAS["stocks"], spark, folder, "stocks")
    first, late = (5, 1, 1, 3, dt.datetime(2025, 7, 2)), (2, 1, 1, 4, dt.datetime(2025, 7, 1))
    _write([first], TABLE_SCHEMAS["restock_requests"], spark, folder, "restock_requests")
    assert getattr(jobs, job)(spark, folder).count() == 1
    _write([first, late], TABLE_SCHEMAS["restock_requests"], spark, folder, "restock_requests")
    assert sorted(r.request_id for r in getattr(jobs, job)(spark, folder).collect()) == [2, 5]
    assert getattr(jobs, job)(spark, folder).count() == 2
    stocks = spark.read.parquet(f"{latest_version(spark, job_folder(spark, job, folder))}/stocks")
    assert [r.quantity for r in stocks.collect()] == [17]


def test_lookups_follow_their_source(spark):
    folder = tempfile.mkdtemp(prefix="tillbook-tables-")
    day = dt.datetime(2025, 1, 1)
    for name in ("a", "b"):
        _write([(1, name, f" {name}@mail.example.com", "x", day, None, None)], TABLE_SCHEMAS["customers"], spark, folder, "customers")
        _write([(1, name, 1, 1, 2025, Decimal("9.00"))], TABLE_SCHEMAS["products"], spark, folder, "products")
        # A version that an interrupted run left half written.
        spark.range(1).write.mode("overwrite").parquet(f"{job_folder(spark, 'customers_by_email', folder)}/v0-half/layout")
        assert [r.full_name for r in jobs.customers_by_email(spark, folder).collect()] == [name]
        assert [r.product_name for r in jobs.products_by_category_brand(spark, folder).collect()] == [name]


def test_lookup_copies_are_rewritten_only_where_their_source_changed(spark):
    folder = tempfile.mkdtemp(prefix="tillbook-tables-")
    order = lambda i, month: (i, 1, 1, 1, dt.date(2025, month, 5), "Pending", dt.datetime(2025, month, 5))
    columns = ["order_id", "customer_id", "store_id", "staff_id", "order_date", "order_status", "created_at"]
    schema = TABLE_SCHEMAS["store_orders"]
    ordered = lambda rows: [tuple(dict(zip(columns, r))[f.name] for f in schema.fields) for r in rows]
    root = job_folder(spark, "orders_by_date", folder)
    _write(ordered([order(1, 10), order(2, 11), order(2, 11)]), schema, spark, folder, "store_orders")
    assert sorted(r.order_id for r in jobs.orders_by_date(spark, folder).collect()) == [1, 2]
    jobs.orders_by_date(spark, folder)
    assert len(committed_versions(spark, root)) == 1
    _write(ordered([order(1, 10), order(2, 11), order(2, 11), order(3, 11)]), schema, spark, folder, "store_orders")
    assert sorted(r.order_id for r in jobs.orders_by_date(spark, folder).collect()) == [1, 2, 3]
    assert [os.path.basename(p) for p in glob.glob(f"{latest_version(spark, root)}/layout/order_month=*")] == ["order_month=2025-11-01"]
    _write(ordered([order(3, 11)]), schema, spark, folder, "store_orders")
    assert [r.order_id for r in jobs.orders_by_date(spark, folder).collect()] == [3]

    _write([(1, "a", "a@mail.example.com", "x", dt.datetime(2025, 1, 1), None, None)], TABLE_SCHEMAS["customers"], spark, folder, "customers")
    for _ in range(2):
        assert jobs.customers_by_email(spark, folder, " A@mail.example.com").count() == 1
    assert len(committed_versions(spark, job_folder(spark, "customers_by_email", folder))) == 1
