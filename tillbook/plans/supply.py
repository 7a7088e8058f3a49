"""Whether stores can meet demand: how long stock lasts, which orders wait for it, and what one
store could send to another."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions import rules
from tillbook.operators.scan import keyed_scan
from tillbook.plans.inventory import STOCK_KEY
from tillbook.sources.tables import distinct_orders

OPEN_STATES = ["Pending", "Processing"]


def days_of_supply(
    stocks: DataFrame, store_orders: DataFrame, order_items: DataFrame, as_of: dt.date = dt.date(2025, 12, 31), days: int = 90
) -> DataFrame:
    """Each stock row with the units its store sold of the product in the ``days`` up to ``as_of``, and
    how many days the stock lasts at that rate.

    Empty or owed stock lasts 0 days. ``days_left`` is NULL for unknown stock and for stock that did
    not sell.
    """
    recent = store_orders.filter(F.col("order_date").between(F.lit(as_of - dt.timedelta(days=days - 1)), F.lit(as_of)))
    per_order = order_items.groupBy("order_id", "product_id").agg(F.sum("quantity").alias("units"))
    sold = per_order.join(distinct_orders(recent, "store_id"), "order_id").groupBy(*STOCK_KEY).agg(F.sum("units").alias("units"))
    units = F.coalesce("units", F.lit(0))
    left = F.when(F.col("quantity") <= 0, F.lit(0.0)).when(units > 0, F.col("quantity") * F.lit(float(days)) / units)
    return stocks.join(sold, STOCK_KEY, "left").select(*STOCK_KEY, "quantity", units.alias("units_sold"), left.alias("days_left"))


def backorders(stocks: DataFrame, store_orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Open orders that a store can't fill because it owes units of a product, with the units each lacks.

    A stock below zero is what the store owes. Older orders are served first, so the newest lack
    units first. The running sum is a keyed scan by order date, so that a product which a third of all
    orders wait for is spread over many tasks.
    """
    owed = stocks.filter("quantity < 0").select(*STOCK_KEY, (-F.col("quantity")).cast("bigint").alias("owed"))
    orders = store_orders.withColumn("state", rules.normalized_status("order_status")).filter(F.col("state").isin(OPEN_STATES))
    orders = distinct_orders(orders, "store_id", "customer_id", "order_date")
    lines = order_items.join(owed.select("product_id").distinct(), "product_id", "left_semi")
    ordered = lines.groupBy("order_id", "product_id").agg(F.sum("quantity").alias("units_ordered")).filter("units_ordered > 0")
    newest_first = {"day": -F.unix_date("order_date"), "turn": -F.col("order_id")}
    waiting = ordered.join(orders, "order_id").join(owed, STOCK_KEY).withColumns(newest_first)
    scanned = keyed_scan(waiting, STOCK_KEY, ["day", "turn"], F.col("day"), sums={"newer": F.col("units_ordered")})
    short = F.least(F.col("units_ordered"), F.col("owed") - F.col("newer")).cast("bigint")
    return scanned.filter("newer < owed").select(
        "order_id", "product_id", "store_id", "customer_id", "order_date", "units_ordered", short.alias("units_short")
    )


def stock_transfer_plan(stocks: DataFrame, keep: int = 20, need: int = 10) -> DataFrame:
    """Units of each product that stores holding more than ``keep`` send to stores holding fewer than ``need``.

    Stores give and receive in the order of their ids. Surplus units of a product, counted through
    in that order, and missing units, counted likewise, meet at equal numbers: between two
    successive starts of a store's units, one store gives to one other. So a product needs as many
    steps as it has stores, not pairs of stores.
    """
    q = F.col("quantity").cast("bigint")
    by_store = Window.partitionBy("product_id", "side").orderBy("store_id")
    sides = stocks.select(
        "product_id", "store_id", F.when(q > keep, "gives").when(q < need, "needs").alias("side"),
        F.when(q > keep, q - keep).otherwise(need - q).alias("units"),
    ).filter("side IS NOT NULL")
    starts = sides.withColumn("at", F.sum("units").over(by_store) - F.col("units"))
    of = lambda side, value: F.when(F.col("side") == side, value)
    steps = starts.groupBy("product_id", "at").agg(
        F.max(of("gives", F.col("store_id"))).alias("giver"),
        F.max(of("needs", F.col("store_id"))).alias("taker"),
        F.coalesce(F.sum(of("gives", F.col("units"))), F.lit(0)).alias("surplus"),
        F.coalesce(F.sum(of("needs", F.col("units"))), F.lit(0)).alias("missing"),
    )
    product = Window.partitionBy("product_id")
    in_order = product.orderBy("at")
    moved = steps.select(
        "product_id", "at",
        F.last("giver", ignorenulls=True).over(in_order).alias("from_store_id"),
        F.last("taker", ignorenulls=True).over(in_order).alias("to_store_id"),
        F.lead("at").over(in_order).alias("next"),
        F.least(F.sum("surplus").over(product), F.sum("missing").over(product)).alias("total"),
    )
    units = F.least("next", "total") - F.col("at")
    return moved.filter(units > 0).select("product_id", "from_store_id", "to_store_id", units.alias("units"))
