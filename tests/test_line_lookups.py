"""Order lines find their orders and products without being sorted, whatever the tables' size."""

import datetime as dt
import re
from decimal import Decimal

import pytest

from tillbook.plans import pricing, quality, sales, sketches
from tillbook.sources.schemas import TABLE_SCHEMAS
from tillbook.sources.tables import with_orders
from tillbook.streaming import sales as stream_sales

DAY = dt.date(2025, 3, 1)


@pytest.fixture
def shop(spark):
    """Order 1 is there twice, order 2 has no line, and one line names the unknown order 9."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    at = dt.datetime(2025, 3, 1, 12)
    rows = {
        "store_orders": [(1, 7, 3, None, DAY, None, at), (1, 7, 3, None, DAY, None, at), (2, 8, 3, None, DAY, None, at)],
        "order_items": [(1, 5, 2, Decimal("4.00")), (1, 5, 2, Decimal("4.00")), (1, 6, 1, Decimal("1.00")), (9, 5, 1, Decimal("4.00"))],
        "products": [(5, "bell", 1, 2, 2024, Decimal("4.00"))],
        "price_updates": [],
        "restock_requests": [],
    }
    yield {name: spark.createDataFrame(r, TABLE_SCHEMAS[name]) for name, r in rows.items()}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def sorted_joins(df, key):
    """Joins on ``key`` alone that sort both of their sides."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(rf"SortMergeJoin(?:\(skew=\w+\))? \[{key}#\d+L?\], .*", plan)


def test_lines_of_repeated_and_unknown_orders(shop):
    found = with_orders(shop["order_items"], shop["store_orders"], "store_id")
    assert sorted((r["order_id"], r["product_id"], r["store_id"]) for r in found.collect()) == [(1, 5, 3), (1, 5, 3), (1, 6, 3)]


def test_off_price_lines(shop):
    off = pricing.off_price_lines(shop["order_items"], shop["store_orders"], shop["price_updates"], shop["products"])
    assert off.count() == 0
    assert not sorted_joins(off, "order_id")


def test_approx_buyers(shop):
    buyers = sketches.approx_buyers_per_product(shop["order_items"], shop["store_orders"])
    assert sorted(map(tuple, buyers.collect())) == [(5, 1), (6, 1)]
    assert not sorted_joins(buyers, "order_id")
    assert not [join for join in sorted_joins(buyers, "product_id") if "LeftSemi" in join]


def test_category_year_sales(shop):
    sold = sales.category_year_sales(shop["store_orders"], shop["order_items"], shop["products"])
    assert list(map(tuple, sold.collect())) == [(2, 2025, 4, Decimal("16.00"))]
    assert not sorted_joins(sold, "order_id")


def test_lines_of_new_orders(shop):
    lines = stream_sales.lines_of(shop["store_orders"].distinct(), shop["order_items"])
    assert lines.count() == 3
    assert not sorted_joins(lines, "order_id")


def test_judged_lines(shop):
    judged = quality.judged_order_items(shop["order_items"], shop["store_orders"], shop["products"])
    assert sorted((r["order_id"], r["product_id"], r["reason"]) for r in judged.collect() if r["reason"]) == [
        (1, 6, "unknown product"), (9, 5, "unknown order"),
    ]
    assert not sorted_joins(judged, "order_id") and not sorted_joins(judged, "product_id")
