"""Hand-worked rows for the supply and price reports."""

import datetime as dt
from decimal import Decimal

from tillbook.plans import pricing, sales, supply

ORDERS = "order_id bigint, customer_id bigint, store_id bigint, staff_id bigint, order_date date, order_status string, created_at timestamp_ntz"
LINES = "order_id bigint, product_id bigint, quantity int, unit_price decimal(10,2)"
STOCKS = "store_id bigint, product_id bigint, quantity int"


def _orders(spark, *rows):
    return spark.createDataFrame([(i, 1, store, None, day, status, None) for i, store, day, status in rows], ORDERS)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_the_newest_orders_wait_for_owed_units(spark):
    """Five units owed, orders of 2, 4 and 3: the last lacks 3, the second 2; closed orders lack none."""
    day = lambda d: dt.date(2025, 5, d)
    orders = _orders(spark, (1, 1, day(1), "Pending"), (2, 1, day(2), " processing\t"), (3, 1, day(3), "PENDING"), (3, 1, day(3), "PENDING"), (4, 1, day(4), "Completed"))
    lines = spark.createDataFrame([(1, 7, 2, None), (2, 7, 3, None), (2, 7, 1, None), (3, 7, 3, None), (4, 7, 9, None), (3, 8, 1, None)], LINES)
    stocks = spark.createDataFrame([(1, 7, -5), (1, 8, 0), (2, 7, -5)], STOCKS)
    found = supply.backorders(stocks, orders, lines).select("order_id", "product_id", "units_ordered", "units_short")
    assert _rows(found) == [(2, 7, 4, 2), (3, 7, 3, 3)]


def test_stores_with_surplus_serve_stores_in_need(spark):
    stocks = [(1, 7, 25), (2, 7, 3), (3, 7, 22), (4, 7, 8), (1, 8, None), (2, 8, 1), (1, 9, 100), (2, 9, -40), (3, 9, 9), (4, 9, 10)]
    plan = supply.stock_transfer_plan(spark.createDataFrame(stocks, STOCKS))
    assert _rows(plan) == [(7, 1, 2, 5), (7, 3, 2, 2), (9, 1, 2, 50), (9, 1, 3, 1)]


def test_supply_lasts_by_recent_sales(spark):
    orders = _orders(spark, (1, 1, dt.date(2025, 10, 3), None), (2, 1, dt.date(2025, 10, 2), None))
    lines = spark.createDataFrame([(1, 7, 9, None), (2, 7, 100, None)], LINES)
    stocks = spark.createDataFrame([(1, 7, 4), (1, 8, 4), (2, 7, -1), (2, 8, None)], STOCKS)
    assert _rows(supply.days_of_supply(stocks, orders, lines)) == [(1, 7, 4, 9, 40.0), (1, 8, 4, 0, None), (2, 7, -1, 0, 0.0), (2, 8, None, 0, None)]


def _priced(spark):
    """Product 7 costs 10.00, from noon of 5 May 12.00, from 8 May no price, from 9 May 12.00 again."""
    at = lambda d, h: dt.datetime(2025, 5, d, h)
    products = spark.createDataFrame([(7, Decimal("10.00")), (8, None)], "product_id bigint, list_price decimal(10,2)")
    updates = [(1, 7, Decimal("11.00"), at(5, 9)), (2, 7, Decimal("12.00"), at(5, 12)), (3, 7, Decimal("12.00"), at(6, 9)), (4, 7, None, at(8, 9)), (5, 7, Decimal("12.00"), at(9, 9))]
    return products, spark.createDataFrame(updates, "update_id bigint, product_id bigint, list_price decimal(10,2), updated_at timestamp_ntz")


def test_off_price_lines_know_every_price_of_the_day(spark):
    products, updates = _priced(spark)
    orders = _orders(spark, *[(d, 1, dt.date(2025, 5, d), None) for d in (4, 5, 6, 9)])
    charged = [(4, "10.00"), (4, "11.00"), (5, "10.00"), (5, "11.00"), (5, "12.00"), (6, "11.00"), (6, "12.00"), (9, "11.00"), (9, "12.00")]
    lines = spark.createDataFrame([(d, 7, 1, Decimal(p)) for d, p in charged] + [(4, 8, 1, Decimal("1.00")), (4, 7, 1, None)], LINES)
    found = pricing.off_price_lines(lines, orders, updates, products).select("order_id", "unit_price", "opening_price")
    assert _rows(found) == [(4, Decimal("11.00"), Decimal("10.00")), (6, Decimal("11.00"), Decimal("12.00")), (9, Decimal("11.00"), None)]


def test_price_periods_cover_every_day_once(spark):
    products, updates = _priced(spark)
    orders = _orders(spark, *[(d, 1, dt.date(2025, 5, d), None) for d in (1, 5, 7)])
    lines = spark.createDataFrame([(1, 7, 1, Decimal("10.00")), (5, 7, 2, Decimal("10.00")), (7, 7, 3, None), (7, 9, 1, None)], LINES)
    found = pricing.price_period_sales(products, updates, orders, lines)
    day = lambda d: dt.date(2025, 5, d)
    periods = {(r.product_id, r.period): (r.first_day, r.last_day, r.list_price, r.units_sold, r.revenue) for r in found.collect()}
    price, nothing = Decimal("12.00"), Decimal("0.00")
    assert periods == {
        (7, 1): (None, day(4), Decimal("10.00"), 1, Decimal("10.00")),
        (7, 2): (day(5), day(7), price, 5, Decimal("20.00")),
        (7, 3): (day(8), day(8), None, 0, nothing),
        (7, 4): (day(9), None, price, 0, nothing),
        (8, 1): (None, None, None, 0, nothing),
    }


def test_retention_counts_each_customer_once_a_month(spark):
    visits = [(1, 1, dt.date(2024, 12, 31)), (2, 1, dt.date(2025, 1, 1)), (3, 1, dt.date(2025, 1, 9)), (4, 2, dt.date(2024, 12, 1)), (5, None, dt.date(2024, 1, 1))]
    orders = spark.createDataFrame(visits, "order_id bigint, customer_id bigint, order_date date")
    december = dt.date(2024, 12, 1)
    assert _rows(sales.customer_retention(orders)) == [(december, 0, 2, 2), (december, 1, 2, 1)]
