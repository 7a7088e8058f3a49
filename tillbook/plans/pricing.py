"""What the catalog's price changes meant for sales.

The last price assigned on a day holds from then on. Prices and sales are first reduced to one row
per product and day, so following one product through time takes no more rows than the calendar has
days, however well it sells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import as_total, line_value, money
from tillbook.sources.tables import distinct_orders, with_orders


def closing_prices(price_updates: DataFrame) -> DataFrame:
    """The last price assigned to each product on each day with an update, as a struct, since it may be NULL."""
    last = F.max_by(F.struct("list_price"), F.struct("updated_at", "update_id"))
    return price_updates.groupBy("product_id", F.to_date("updated_at").alias("day")).agg(last.alias("closing"))


def off_price_lines(order_items: DataFrame, store_orders: DataFrame, price_updates: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines charged at a price their product did not have on the day of the order.

    Valid are the price at the start of the day and every price assigned during it. Lines without
    a price, and products without any valid price that day, are left out.
    """
    lines = with_orders(order_items.filter("unit_price IS NOT NULL"), store_orders, "order_date")
    charged = lines.select("product_id", F.col("order_date").alias("day"), "unit_price").distinct()

    # A closing price opens the next day. On the same day it comes before the question.
    opening = closing_prices(price_updates).select("product_id", F.date_add("day", 1).alias("day"), F.lit(0).alias("asks"), "closing")
    asked = charged.select("product_id", "day").distinct().withColumns({"asks": F.lit(1), "closing": F.lit(None).cast(opening.schema["closing"].dataType)})
    so_far = Window.partitionBy("product_id").orderBy("day", "asks")
    opened = opening.unionByName(asked).withColumn("opening", F.last("closing", ignorenulls=True).over(so_far)).filter("asks = 1")
    first = F.when(F.col("opening").isNull(), F.col("list_price")).otherwise(F.col("opening.list_price"))
    opened = opened.join(products.select("product_id", "list_price"), "product_id", "left").select("product_id", "day", first.alias("opening_price"))

    assigned = price_updates.filter("list_price IS NOT NULL").select("product_id", F.to_date("updated_at").alias("day"), F.col("list_price").alias("unit_price")).distinct()
    repriced = assigned.select("product_id", "day").distinct().withColumn("repriced", F.lit(True))
    off = (
        charged.join(opened, ["product_id", "day"])
        .join(repriced, ["product_id", "day"], "left")
        .filter("(opening_price IS NOT NULL OR repriced) AND NOT unit_price <=> opening_price")
        .join(assigned, ["product_id", "day", "unit_price"], "left_anti")
        .select("product_id", F.col("day").alias("order_date"), "unit_price", "opening_price")
    )
    return lines.join(off, ["product_id", "order_date", "unit_price"]).select(
        "order_id", "product_id", "order_date", "quantity", "unit_price", "opening_price"
    )


def price_periods(products: DataFrame, price_updates: DataFrame) -> DataFrame:
    """The periods in which each product kept one price, numbered from 1. The first has no first day and
    the last no last day, so a product's periods cover every day once."""
    known = closing_prices(price_updates).join(products.select("product_id"), "product_id", "left_semi")
    prices = known.select("product_id", "day", "closing.list_price").unionByName(
        products.select("product_id", F.lit(None).cast("date").alias("day"), "list_price")
    )
    in_order = Window.partitionBy("product_id").orderBy(F.col("day").asc_nulls_first())
    changes = prices.withColumn("before", F.lag("list_price").over(in_order)).filter("day IS NULL OR NOT list_price <=> before")
    return changes.select(
        "product_id",
        F.row_number().over(in_order).alias("period"),
        F.col("day").alias("first_day"),
        F.date_sub(F.lead("day").over(in_order), 1).alias("last_day"),
        "list_price",
    )


def price_period_sales(products: DataFrame, price_updates: DataFrame, store_orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """What each product sold in each period of one price, also where it sold nothing."""
    per_order = order_items.groupBy("order_id", "product_id").agg(F.sum("quantity").alias("units"), F.sum(line_value()).alias("value"))
    daily = (
        per_order.join(distinct_orders(store_orders, "order_date"), "order_id")
        .groupBy("product_id", F.col("order_date").alias("day"))
        .agg(F.sum("units").alias("units"), F.sum("value").alias("value"))
    )
    periods = price_periods(products, price_updates)
    # Periods and days of sales in one row of time; a period comes before the sales of its first day.
    events = periods.withColumn("day", F.col("first_day")).unionByName(daily, allowMissingColumns=True)
    so_far = Window.partitionBy("product_id").orderBy(F.col("day").asc_nulls_first(), F.col("period").asc_nulls_last())
    found = events.withColumn("at", F.last("period", ignorenulls=True).over(so_far)).filter("at IS NOT NULL")
    kept = [F.max(c).alias(c) for c in ("first_day", "last_day", "list_price")]
    return (
        found.groupBy("product_id", F.col("at").alias("period"))
        .agg(*kept, F.sum("units").alias("units"), F.sum("value").alias("value"))
        .select(
            "product_id", "period", "first_day", "last_day", "list_price",
            F.coalesce("units", F.lit(0)).alias("units_sold"), as_total(F.coalesce("value", money("0.00"))).alias("revenue"),
        )
    )
