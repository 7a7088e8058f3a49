"""The nightly run: every stage commits once; a rerun reuses committed stages."""

import datetime as dt
import glob
import os
import shutil
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tillbook.operators.snapshots import MARKER, exists, read_marker
from tillbook.plans import inventory
from tillbook.plans.maintenance import nightly_store_maintenance
from tillbook.sources.tables import RetailTables


def _attempt(spark, folder, stage, night="2025-12-31"):
    return read_marker(spark, f"{folder}/night-{night}/{stage}").split("\n")[0]


def test_nightly_run_is_restartable(spark, odd_dir):
    folder = tempfile.mkdtemp(prefix="tillbook-night-")
    first = nightly_store_maintenance(spark, odd_dir, folder)
    stages = ["1-restocks", "2-orders", "3-decrement", "4-replenish", "5-logs"]
    assert all(exists(spark, f"{folder}/night-2025-12-31/{s}/{MARKER}") for s in stages)
    again = nightly_store_maintenance(spark, odd_dir, folder)
    assert sorted(first.collect()) == sorted(again.collect())
    assert {r.stage for r in first.collect()} == {"restocks", "orders", "decrement", "replenish", "logs"}


def test_nightly_replenishment_reads_the_decremented_stock(spark, odd_dir):
    folder = tempfile.mkdtemp(prefix="tillbook-night-")
    nightly_store_maintenance(spark, odd_dir, folder)
    decremented = spark.read.parquet(f"{_attempt(spark, folder, '3-decrement')}/stocks")
    replenished = spark.read.parquet(f"{_attempt(spark, folder, '4-replenish')}/stocks")
    expected = inventory.auto_replenish(decremented)
    assert sorted(replenished.collect()) == sorted(expected.select(*replenished.columns).collect())
    stocks = RetailTables(spark, odd_dir).stocks
    assert replenished.count() == stocks.count()
    assert replenished.filter(F.col("quantity").isNull()).count() >= stocks.filter(F.col("quantity").isNull()).count()


def test_nights_in_a_row_handle_each_request_and_order_once(spark, odd_dir):
    """Nights of the 10th and the 12th of December: the second also takes what came on the 11th."""
    t = RetailTables(spark, odd_dir)
    folder = tempfile.mkdtemp(prefix="tillbook-night-")
    days = [dt.date(2025, 12, 10), dt.date(2025, 12, 12)]
    spans = {days[0]: days[:1], days[1]: [dt.date(2025, 12, 11), days[1]]}
    for day in days:
        nightly_store_maintenance(spark, odd_dir, folder, day)

    def written(day, stage, name):
        return spark.read.parquet(f"{_attempt(spark, folder, stage, day.isoformat())}/{name}").collect()

    stocks = {(r.store_id, r.product_id): r.quantity for r in t.stocks.collect()}
    requests = sorted(t.restock_requests.collect(), key=lambda r: r.request_id)
    orders = {r.order_id: r for r in t.store_orders.collect()}
    audit_ids, order_ids = [], []
    for day in days:
        due = [r for r in requests if r.requested_at and r.requested_at.date() in spans[day]]
        assert sorted(r.request_id for r in written(day, "1-restocks", "outcomes")) == [r.request_id for r in due]
        for r in due:
            key = (r.store_id, r.product_id)
            if stocks.get(key) is not None:
                stocks[key] = None if r.restock_qty is None else stocks[key] + r.restock_qty
        assert {(r.store_id, r.product_id): r.quantity for r in written(day, "1-restocks", "stocks")} == stocks
        stocks = {(r.store_id, r.product_id): r.quantity for r in written(day, "4-replenish", "stocks")}
        due_orders = {r.request_id for r in t.order_requests.collect() if r.requested_at and r.requested_at.date() in spans[day]}
        assert {r.request_id for r in written(day, "2-orders", "outcomes")} == due_orders
        placed = {r.order_id for r in written(day, "2-orders", "new_orders")}
        arrived = {i for i, r in orders.items() if r.created_at and r.created_at.date() in spans[day]}
        audited = written(day, "5-logs", "order_audit")
        assert sorted(r.order_id for r in audited) == sorted(arrived | placed)
        audit_ids += [r.audit_id for r in audited]
        order_ids += placed
    assert sorted(audit_ids) == list(range(1, len(audit_ids) + 1))
    assert len(set(order_ids)) == len(order_ids)
    with pytest.raises(ValueError):
        nightly_store_maintenance(spark, odd_dir, folder, dt.date(2025, 12, 11))


def test_an_order_that_arrives_after_the_run_is_handled_the_next_night(spark, odd_dir):
    source, folder = tempfile.mkdtemp(prefix="tillbook-tables-"), tempfile.mkdtemp(prefix="tillbook-night-")
    days = [dt.date(2025, 12, 10), dt.date(2025, 12, 11)]
    for path in glob.glob(f"{odd_dir}/*.parquet"):
        shutil.copy(path, source)
    orders = pq.read_table(f"{odd_dir}/store_orders.parquet")
    on_first_day = pc.equal(orders["created_at"].cast("date32"), days[0])
    late_id = pc.min(orders.filter(on_first_day)["order_id"]).as_py()
    os.chmod(f"{source}/store_orders.parquet", 0o644)
    pq.write_table(orders.filter(pc.not_equal(orders["order_id"], late_id)), f"{source}/store_orders.parquet")
    nightly_store_maintenance(spark, source, folder, days[0])
    pq.write_table(orders, f"{source}/store_orders.parquet")
    spark.catalog.clearCache()
    nightly_store_maintenance(spark, source, folder, days[1])
    audited = [
        [r.order_id for r in spark.read.parquet(f"{_attempt(spark, folder, '5-logs', d.isoformat())}/order_audit").collect()] for d in days
    ]
    assert late_id not in audited[0] and audited[1].count(late_id) == 1
    assert not set(audited[0]) & set(audited[1])
