"""The stock ledger against a plain loop, and over several runs on one shop."""

import datetime as dt
import glob
import os
import shutil
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from tillbook.operators.snapshots import latest_version
from tillbook.plans import jobs
from tillbook.session import job_folder
from tillbook.sources.current import CurrentTables

TABLES = ["restock_requests", "order_requests", "customers", "products", "stocks", "store_orders", "order_items"]


def rows_of(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def looped(folder: str) -> tuple[list[tuple], dict]:
    """Every movement, applied one by one."""
    stocks = {(r["store_id"], r["product_id"]): r["quantity"] for r in rows_of(folder, "stocks")}
    customers = {r["customer_id"] for r in rows_of(folder, "customers")}
    products = {r["product_id"] for r in rows_of(folder, "products")}
    asked = [(r["requested_at"], 0, r["request_id"], r, r["restock_qty"]) for r in rows_of(folder, "restock_requests")]
    asked += [
        (r["requested_at"], 1, r["request_id"], r, r["quantity"])
        for r in rows_of(folder, "order_requests")
        if r["customer_id"] in customers and r["product_id"] in products
    ]
    ledger = []
    for at, is_order, request, r, amount in sorted(asked, key=lambda x: x[:3]):
        key = r["store_id"], r["product_id"]
        before = stocks.get(key)
        if is_order:
            after = None if before is None or amount is None else before - amount
        else:
            after = None if amount is None else (before or 0) + amount
        if key in stocks or not is_order:
            stocks[key] = after
        ledger.append(("order" if is_order else "restock", request, *key, at, before, after))
    return sorted(ledger, key=str), stocks


def copied(folder: str) -> str:
    own = tempfile.mkdtemp(prefix="tillbook-tables-")
    for path in glob.glob(f"{folder}/*.parquet"):
        if os.path.basename(path)[:-8] in TABLES:
            shutil.copyfile(path, f"{own}/{os.path.basename(path)}")
    return own


@pytest.mark.parametrize("tables", ["odd_dir", "sf_small"])
def test_ledger_equals_applying_requests_one_by_one(spark, request, tables):
    folder = copied(request.getfixturevalue(tables))
    expected, stocks = looped(folder)
    assert sorted(map(tuple, jobs.stock_ledger(spark, folder).collect()), key=str) == expected
    closing = {(r.store_id, r.product_id): r.quantity for r in CurrentTables(spark, folder).stocks.collect()}
    assert closing == stocks


def test_two_runs_share_stocks_and_order_ids(spark, odd_dir):
    folder = copied(odd_dir)
    whole, _ = looped(folder)
    cut = dt.datetime(2025, 11, 1)
    later = {}
    for name in ("restock_requests", "order_requests"):
        later[name] = pq.read_table(f"{folder}/{name}.parquet")
        pq.write_table(later[name].filter(pc.less(later[name]["requested_at"], cut)), f"{folder}/{name}.parquet")
    first = jobs.stock_ledger(spark, folder).count()
    for name, table in later.items():
        pq.write_table(table, f"{folder}/{name}.parquet")
    second = jobs.stock_ledger(spark, folder)
    assert 0 < first < second.count()
    assert sorted(map(tuple, second.collect()), key=str) == whole
    assert jobs.stock_ledger(spark, folder).count() == len(whole)

    current = CurrentTables(spark, folder)
    assert len(current.versions) == 2
    placed = sum(m[0] == "order" for m in whole)
    highest = max(r["order_id"] for name in ("store_orders", "order_items") for r in rows_of(folder, name))
    new = [r.order_id for r in current.store_orders.filter(f"order_id > {highest}").collect()]
    assert sorted(new) == list(range(highest + 1, highest + 1 + placed))
    prices = {r["product_id"]: r["list_price"] for r in rows_of(folder, "products")}
    lines = current.order_items.filter(f"order_id > {highest}").collect()
    assert sorted(r.order_id for r in lines) == sorted(new) and all(r.unit_price == prices[r.product_id] for r in lines)

    spark.conf.set(jobs.CURRENT_CONF, "true")
    try:  # reports can read the shop as it is now
        assert jobs.stock_level_status(spark, folder).count() == current.stocks.count()
    finally:
        spark.conf.unset(jobs.CURRENT_CONF)


def test_placing_orders_twice_uses_no_order_id_twice(spark, odd_dir):
    folder = copied(odd_dir)
    requests = pq.read_table(f"{folder}/order_requests.parquet")
    pq.write_table(requests.slice(0, len(requests) // 2), f"{folder}/order_requests.parquet")
    half = {r.request_id: r.order_id for r in jobs.place_orders(spark, folder).collect()}
    pq.write_table(requests, f"{folder}/order_requests.parquet")
    outcomes = {r.request_id: r.order_id for r in jobs.place_orders(spark, folder).collect()}
    given = [i for i in outcomes.values() if i is not None]
    assert len(outcomes) == len(requests) and half.items() <= outcomes.items() and len(set(given)) == len(given)
    stocks = spark.read.parquet(f"{latest_version(spark, job_folder(spark, 'place_orders', folder))}/stocks")
    assert sorted(stocks.collect()) == sorted(jobs.place_orders_stocks(spark, folder).select(*stocks.columns).collect())
