"""Running sales figures from the order and line feeds: daily sales per store, and each
customer's loyalty tier changes.

Daily sales per store: orders can arrive weeks after their order date, and after their
lines. Both feeds are merged into one stream. State kept between batches, written per batch
and partitioned by order-id range (``order_id div ORDER_ID_RANGE``):

* ``orders``: each order id once, with its store and order date;
* ``lines``: per batch and order id, the sum of the new lines' values, how many of them had
  a value, and how many lines there were.

Order ids grow as orders arrive, so a batch touches few ranges, and it reads only those
ranges of the state, from earlier batches only. For every order it touches (new orders, and
orders that received lines) it computes the order's contribution to its (store, day) before
and after the batch: one order and its line value once the order is known and has a line.
The difference, summed per (store, day), is added to the previous batch's output snapshot,
and the result is written under this batch's id. The output holds one row per store and day,
so it grows with the calendar and the stores, not with the data. A late row updates its own
day and never a later one, and a replayed batch reads the same earlier state and rewrites the
same snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.functions.money import as_total, line_value
from tillbook.plans.sales import order_values, tier_changes
from tillbook.sources.tables import looked_up
from tillbook.streaming.feeds import (
    latest_batch,
    latest_batch_before,
    read_batches,
    read_partitions,
    run_until_caught_up,
    write_batch,
)
from tillbook.streaming.logs import not_logged_before

ORDER_ID_RANGE = 1_000_000
ORDER_STATE = "order_id bigint, store_id bigint, order_date date"
LINE_STATE = "order_id bigint, value decimal(31,2), valued bigint, lines bigint"
SNAPSHOT = "store_id bigint, order_date date, order_count bigint, revenue decimal(31,2), valued bigint"
OUTPUT_COLUMNS = ["store_id", "order_date", "order_count", "revenue"]


def _schema(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


def _as_events(orders_feed: DataFrame, lines_feed: DataFrame) -> DataFrame:
    orders = orders_feed.select(
        F.lit("order").alias("kind"),
        "order_id",
        "store_id",
        "order_date",
        F.lit(None).cast("decimal(21,2)").alias("line_value"),
    )
    lines = lines_feed.select(
        F.lit("line").alias("kind"),
        "order_id",
        F.lit(None).cast("bigint").alias("store_id"),
        F.lit(None).cast("date").alias("order_date"),
        line_value().alias("line_value"),
    )
    return orders.unionByName(lines)


def _contributions(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per (store, day): orders with a line, their line value and valued-line count."""
    per_order = lines.groupBy("order_id").agg(
        F.sum("value").alias("value"), F.sum("valued").alias("valued"), F.sum("lines").alias("lines")
    )
    return (
        orders.join(per_order, "order_id")
        .filter(F.col("lines") > 0)
        .groupBy("store_id", "order_date")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.sum(F.coalesce(F.col("value"), F.lit(0))).alias("revenue"),
            F.sum("valued").alias("valued"),
        )
    )


def run_store_daily_sales(
    orders_feed: DataFrame, lines_feed: DataFrame, state_folder: str, output_folder: str, checkpoint: str
) -> DataFrame:
    """Keep per-store daily revenue current as orders and lines arrive; returns the table."""
    spark = orders_feed.sparkSession
    orders_folder = f"{state_folder}/orders"
    lines_folder = f"{state_folder}/lines"
    id_range = F.expr(f"order_id div {ORDER_ID_RANGE}")

    def process(batch: DataFrame, batch_id: int) -> None:
        arriving = (
            batch.filter(F.col("kind") == "order")
            .select("order_id", "store_id", "order_date")
            .dropDuplicates(["order_id"])
            .withColumn("id_range", id_range)
        )
        new_lines = (
            batch.filter(F.col("kind") == "line")
            .groupBy("order_id")
            .agg(
                F.sum("line_value").cast("decimal(31,2)").alias("value"),
                F.count("line_value").alias("valued"),
                F.count(F.lit(1)).alias("lines"),
            )
            .withColumn("id_range", id_range)
        )
        ranges = [
            r[0] for r in arriving.select("id_range").union(new_lines.select("id_range")).distinct().collect()
        ]
        order_state, line_state = _schema(ORDER_STATE), _schema(LINE_STATE)
        prior_orders = read_partitions(spark, orders_folder, "id_range", ranges, order_state, before=batch_id)
        prior_lines = read_partitions(spark, lines_folder, "id_range", ranges, line_state, before=batch_id)
        new_orders = arriving.join(prior_orders.select("order_id"), "order_id", "left_anti")
        orders_path = write_batch(new_orders, orders_folder, batch_id, partition_by=["id_range"])
        lines_path = write_batch(new_lines, lines_folder, batch_id, partition_by=["id_range"])
        written_orders = spark.read.schema(order_state).parquet(orders_path).select(*order_state.fieldNames())
        written_lines = spark.read.schema(line_state).parquet(lines_path).select(*line_state.fieldNames())
        touched = written_orders.select("order_id").union(written_lines.select("order_id")).distinct()
        before_orders = prior_orders.join(touched, "order_id", "left_semi")
        after_orders = before_orders.unionByName(written_orders.join(touched, "order_id", "left_semi"))
        before_lines = prior_lines.join(touched, "order_id", "left_semi")
        after_lines = before_lines.unionByName(written_lines)
        before = _contributions(before_orders, before_lines)
        after = _contributions(after_orders, after_lines)
        negated = before.select(
            "store_id", "order_date", (-F.col("order_count")).alias("order_count"),
            (-F.col("revenue")).alias("revenue"), (-F.col("valued")).alias("valued"),
        )
        previous = latest_batch_before(spark, output_folder, batch_id)
        parts = [after, negated]
        if previous is not None:
            parts.append(spark.read.schema(_schema(SNAPSHOT)).parquet(previous))
        combined = parts[0]
        for part in parts[1:]:
            combined = combined.unionByName(part)
        snapshot = (
            combined.groupBy("store_id", "order_date")
            .agg(
                F.sum("order_count").alias("order_count"),
                F.sum("revenue").cast("decimal(31,2)").alias("revenue"),
                F.sum("valued").alias("valued"),
            )
            .filter(F.col("order_count") > 0)
        )
        write_batch(snapshot, output_folder, batch_id)

    run_until_caught_up(_as_events(orders_feed, lines_feed), process, checkpoint)
    newest = latest_batch(spark, output_folder)
    if newest is None:
        empty = "store_id bigint, order_date date, order_count bigint, revenue decimal(18,2)"
        return spark.createDataFrame([], _schema(empty))
    snapshot = spark.read.schema(_schema(SNAPSHOT)).parquet(newest)
    return snapshot.select(
        "store_id",
        "order_date",
        "order_count",
        as_total(F.when(F.col("valued") > 0, F.col("revenue"))).alias("revenue"),
    )


# Values of orders, and customers' totals, are kept by customer in this many buckets.
CUSTOMER_BUCKETS = 64
VALUED_ORDERS = "order_id bigint, customer_id bigint, order_date date, order_value decimal(31,2)"
TOTALS = "customer_id bigint, total_spent decimal(31,2), last struct<order_date: date, order_id: bigint>, restated bigint, batch bigint"
TIER_CHANGES = (
    "customer_id bigint, order_id bigint, order_date date, cumulative_spent decimal(18,2), "
    "previous_tier string, new_tier string, batch bigint"
)


def _customer_totals(spark: SparkSession, state_folder: str, buckets: list[int], before: int = 2**62) -> DataFrame:
    rows = read_partitions(spark, f"{state_folder}/totals", "bucket", buckets, _schema(TOTALS), before=before)
    newest = F.max_by(F.struct("total_spent", "last", "restated"), "batch").alias("newest")
    return rows.groupBy("customer_id").agg(newest).select("customer_id", "newest.*")


def customer_totals(spark: SparkSession, state_folder: str) -> DataFrame:
    """Each customer's ``total_spent`` over the orders that the tier stream has seen."""
    return _customer_totals(spark, state_folder, list(range(CUSTOMER_BUCKETS))).select("customer_id", "total_spent")


def lines_of(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """The lines of ``orders``, which hold each order once."""
    return order_items.join(looked_up(orders.select("order_id")), "order_id", "left_semi")


def run_loyalty_tier_upgrades(
    orders_feed: DataFrame,
    customers: DataFrame,
    order_items: DataFrame,
    state_folder: str,
    output_folder: str,
    checkpoint: str,
) -> DataFrame:
    """Keep every customer's running total and tier changes current as orders arrive on the feed.

    An order is valued once, from its lines when it arrives, and added to its customer's stored
    total; the changes it causes follow from that total. Only a customer who gets an order dated
    before others already counted is gone through again, from the stored order values, and the
    changes found then replace the earlier ones. Redelivered orders are ignored, and a replayed batch
    writes the same rows again, so no change is reported twice.
    """
    spark = orders_feed.sparkSession
    seen_folder, totals_folder = f"{state_folder}/orders", f"{state_folder}/totals"
    bucket = F.pmod(F.col("customer_id"), F.lit(CUSTOMER_BUCKETS)).cast("int")
    order_schema = _schema(VALUED_ORDERS)

    def process(batch: DataFrame, batch_id: int) -> None:
        arriving = batch.filter(F.col("customer_id").isNotNull()).join(customers.select("customer_id"), "customer_id", "left_semi")
        everything = read_partitions(spark, seen_folder, "bucket", list(range(CUSTOMER_BUCKETS)), order_schema, before=batch_id)
        new = not_logged_before(arriving.select("order_id", "customer_id", "order_date"), everything, "order_id")
        valued = order_values(new, lines_of(new, order_items)).withColumns({"order_value": F.col("order_value").cast("decimal(31,2)"), "bucket": bucket})
        path = write_batch(valued.repartition("bucket", F.col("order_id") % 8), seen_folder, batch_id, partition_by=["bucket"])
        valued = spark.read.schema(order_schema).parquet(path).select(*order_schema.fieldNames())

        touched = [r[0] for r in valued.select(bucket).distinct().collect()]
        totals = _customer_totals(spark, state_folder, touched, before=batch_id)
        position = F.struct("order_date", "order_id")
        added = valued.groupBy("customer_id").agg(
            F.sum("order_value").alias("added"), F.min(position).alias("first"), F.max(position).alias("newest")
        )
        late = F.coalesce(F.col("first") < F.col("last"), F.lit(False))
        state = added.join(totals, "customer_id", "left").withColumn("late", late).persist()

        seen = read_partitions(spark, seen_folder, "bucket", touched, order_schema, before=batch_id)
        again = seen.join(state.filter("late").select("customer_id"), "customer_id", "left_semi")
        earlier = F.when(F.col("late") | F.col("total_spent").isNull(), F.lit(0)).otherwise(F.col("total_spent"))
        started = valued.unionByName(again.select(*valued.columns)).join(
            state.select("customer_id", earlier.cast("decimal(31,2)").alias("spent_earlier")), "customer_id"
        )
        write_batch(tier_changes(started).withColumn("batch", F.lit(batch_id).cast("bigint")), output_folder, batch_id)

        after = state.select(
            "customer_id",
            (F.coalesce("total_spent", F.lit(0)) + F.col("added")).cast("decimal(31,2)").alias("total_spent"),
            F.greatest("last", "newest").alias("last"),
            F.when(F.col("late"), F.lit(batch_id)).otherwise(F.coalesce("restated", F.lit(0))).cast("bigint").alias("restated"),
            F.lit(batch_id).cast("bigint").alias("batch"),
            bucket.alias("bucket"),
        )
        write_batch(after.repartition("bucket"), totals_folder, batch_id, partition_by=["bucket"])
        state.unpersist()

    run_until_caught_up(orders_feed, process, checkpoint)
    changes = read_batches(spark, output_folder, _schema(TIER_CHANGES))
    restated = _customer_totals(spark, state_folder, list(range(CUSTOMER_BUCKETS))).select("customer_id", "restated")
    return changes.join(restated, "customer_id").filter("batch >= restated").drop("batch", "restated")
