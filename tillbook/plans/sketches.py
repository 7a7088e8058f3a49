"""Approximate reports with stated error bounds.

Distinct counts use DataSketches HLL sketches (``hll_sketch_agg``): a group's sketch stays a
short list of hashes while the group is small and becomes a fixed-size register array when
it grows, and partial sketches merge map-side. A product bought by a third of all customers
therefore costs one bounded sketch per partition, and the many small groups stay cheap
(the dense HyperLogLog++ of ``approx_count_distinct`` allocates its full register array for
every group). Groups whose estimate is small are recounted exactly from distinct (group,
customer) pairs restricted to those groups, so small counts come back exact and the exact
pass never touches a large group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import as_total
from tillbook.sources.tables import distinct_orders, looked_up, order_line_totals, with_orders

# Sketch size: 2**14 registers, relative standard error about 0.8%, so a 5% bound is 6 sigma.
SKETCH_LG_K = 14
# Groups estimated below this are recounted exactly.
EXACT_BELOW = 1000


def approx_distinct(
    df: DataFrame, keys: Sequence[str], value: str, *, lg_k: int = SKETCH_LG_K, exact_below: int = EXACT_BELOW
) -> DataFrame:
    """Per group: approximate distinct non-NULL ``value`` count, exact for small groups."""
    keys = list(keys)
    present = df.filter(F.col(value).isNotNull())
    estimates = present.groupBy(*keys).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k)).alias("_estimate")
    )
    small = estimates.filter(F.col("_estimate") < exact_below).select(*keys)
    exact = (
        present.select(*keys, value)
        .join(looked_up(small), keys, "left_semi")
        .distinct()
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_exact"))
    )
    return estimates.join(exact, keys, "left").select(
        *keys, F.coalesce(F.col("_exact"), F.col("_estimate")).cast("bigint").alias("approx")
    )


def approx_buyers_per_product(order_items: DataFrame, store_orders: DataFrame) -> DataFrame:
    """Approximate distinct buying customers per product over lines of known orders."""
    lines = with_orders(order_items.select("order_id", "product_id"), store_orders, "customer_id")
    return approx_distinct(lines, ["product_id"], "customer_id").withColumnRenamed("approx", "approx_buyers")


def approx_store_month_customers(store_orders: DataFrame) -> DataFrame:
    """Approximate distinct buying customers per store and month."""
    orders = store_orders.select("store_id", F.trunc("order_date", "month").alias("month"), "customer_id")
    return approx_distinct(orders, ["store_id", "month"], "customer_id").withColumnRenamed("approx", "approx_customers")


def order_total_quantiles(
    store_orders: DataFrame, order_items: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of order totals (orders with lines; NULL totals left out).

    ``percentile_approx`` keeps a bounded summary per partition and merges them; its rank
    error is at most N / ``accuracy``.
    """
    totals = distinct_orders(store_orders).join(order_line_totals(order_items), "order_id").filter(
        F.col("order_value").isNotNull()
    )
    qs = list(quantiles)
    agg = totals.agg(F.percentile_approx(as_total(F.col("order_value")), qs, accuracy).alias("_values"))
    return agg.select(
        F.posexplode(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_values").alias("v")))
    ).select(F.col("col.q").alias("quantile"), as_total(F.col("col.v")).alias("order_total"))


def heavy_hitter_products(order_items: DataFrame, share: float = 0.01) -> DataFrame:
    """Products named by more than ``share`` of all order lines, with their line counts.

    Line counts per product are combined map-side, so the shuffle carries one row per
    product and partition; the total is a scalar subquery over the same counts.
    """
    counts = order_items.groupBy("product_id").agg(F.count(F.lit(1)).alias("approx_lines"))
    total = counts.agg(F.sum("approx_lines")).scalar()
    return counts.filter(F.col("approx_lines") > total * F.lit(share))
