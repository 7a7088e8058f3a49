"""Change-driven logs: welcome log for new customers, order audit, price history.

Each runs a feed through Structured Streaming and appends to its log one micro-batch at a
time. Log ids continue from the highest id of the batches before, in key order inside the batch:
distinct across batches and runs sharing the log, and the same when a batch is replayed.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tillbook.functions import messages
from tillbook.operators.ids import assign_sequential_ids
from tillbook.plans.catalog import price_history
from tillbook.sources.schemas import CUSTOMER_LOG, ORDER_AUDIT, PRICE_HISTORY
from tillbook.streaming.feeds import read_batches, read_partitions, run_until_caught_up, write_batch, written_batches


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def last_id_before(spark: SparkSession, log_folder: str, id_col: str, batch_id: int) -> int:
    """The highest id in the log's batches before ``batch_id``; 0 if they hold no row."""
    for path in [p for b, p in written_batches(spark, log_folder).items() if b < batch_id][::-1]:
        highest = spark.read.parquet(path).agg(F.max(id_col)).first()[0]
        if highest is not None:
            return highest
    return 0


def welcome_log_rows(new_customers: DataFrame, last_id: int, logged_at: dt.datetime) -> DataFrame:
    """One welcome log row per newly inserted customer, with ids after ``last_id``."""
    rows = assign_sequential_ids(new_customers.select("customer_id"), "customer_id", "log_id", last_id)
    return rows.select(
        "log_id",
        "customer_id",
        F.lit(messages.WELCOME_ACTION).alias("action"),
        F.lit(logged_at.isoformat(sep=" ")).cast("timestamp_ntz").alias("log_date"),
    )


def run_customer_welcome_log(customers_feed: DataFrame, log_folder: str, checkpoint: str) -> DataFrame:
    """Append a welcome row for every customer arriving on the feed; returns the whole log."""

    def process(batch: DataFrame, batch_id: int) -> None:
        last_id = last_id_before(batch.sparkSession, log_folder, "log_id", batch_id)
        write_batch(welcome_log_rows(batch, last_id, _now()), log_folder, batch_id)

    run_until_caught_up(customers_feed, process, checkpoint)
    return read_batches(customers_feed.sparkSession, log_folder, CUSTOMER_LOG)


def audit_rows(new_orders: DataFrame, last_id: int, audited_at: dt.datetime) -> DataFrame:
    """One audit row per new order, with ids after ``last_id``."""
    rows = assign_sequential_ids(new_orders, "order_id", "audit_id", last_id)
    return rows.select(
        "audit_id",
        "order_id",
        "customer_id",
        "store_id",
        "staff_id",
        "order_date",
        F.lit(audited_at.isoformat(sep=" ")).cast("timestamp_ntz").alias("audit_timestamp"),
    )


# The ranges of ids by which a batch looks up what is already logged.
LOOKUP_RANGES = 32


def not_logged_before(batch: DataFrame, log: DataFrame, id_col: str) -> DataFrame:
    """Rows of ``batch``, one per id, whose id the log lacks.

    Only the parts of the log with ids near those of the batch are read: a few ranges cover the batch,
    and log files outside them are skipped by their recorded smallest and largest id.
    """
    rows = batch.dropDuplicates([id_col])
    low, high = rows.agg(F.min(id_col), F.max(id_col)).first()
    if low is None:
        return rows
    width = (high - low) // LOOKUP_RANGES + 1
    ranges = rows.groupBy(F.expr(f"({id_col} - {low}) div {width}")).agg(F.min(id_col), F.max(id_col)).collect()
    near = reduce(or_, [F.col(id_col).between(first, last) for _, first, last in ranges])
    return rows.join(log.filter(near).select(id_col), id_col, "left_anti").select(*batch.columns)


def run_order_audit(orders_feed: DataFrame, log_folder: str, checkpoint: str) -> DataFrame:
    """Audit every new order once, even when a redelivered copy arrives much later.

    The audit log itself tells which orders are known, so the stream keeps no state of its own.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = not_logged_before(batch, read_batches(spark, log_folder, ORDER_AUDIT, before=batch_id), "order_id")
        last_id = last_id_before(spark, log_folder, "audit_id", batch_id)
        write_batch(audit_rows(new, last_id, _now()), log_folder, batch_id)

    run_until_caught_up(orders_feed, process, checkpoint)
    return read_batches(orders_feed.sparkSession, log_folder, ORDER_AUDIT)


# Price history is kept by product in this many buckets; a micro-batch reads only those it touches.
PRICE_BUCKETS = 64
_REVISED = StructType([*PRICE_HISTORY.fields, StructField("revision", LongType())])


def _latest_revisions(rows: DataFrame) -> DataFrame:
    """Each history row as it was written last."""
    newest = F.max_by(F.struct(*[f.name for f in PRICE_HISTORY.fields]), "revision").alias("row")
    return rows.groupBy("history_id").agg(newest).select("row.*")


def run_price_history(updates_feed: DataFrame, products: DataFrame, history_folder: str, checkpoint: str) -> DataFrame:
    """Log every price assignment with its old and new price, correct even for late rows.

    A batch adds a row for each new update. An update that comes late also changes the old price of
    the one after it; that row is written again, and the latest revision counts. Nothing else is
    rewritten. Repeats of an update already logged are ignored. history_id is the update's id.
    """
    spark = updates_feed.sparkSession
    bucket = F.pmod(F.col("product_id"), F.lit(PRICE_BUCKETS)).cast("int")

    def process(batch: DataFrame, batch_id: int) -> None:
        touched = [r[0] for r in batch.select(bucket.alias("b")).distinct().collect()]
        if not touched:
            return
        logged = read_partitions(spark, history_folder, "bucket", touched, _REVISED, before=batch_id)
        logged = _latest_revisions(logged.join(batch.select("product_id").distinct(), "product_id", "left_semi"))
        known = logged.select(
            F.col("history_id").alias("update_id"), "product_id", F.col("new_price").alias("list_price"),
            F.col("change_date").alias("updated_at"), F.col("changed_by").alias("updated_by"), F.lit(False).alias("new"),
        )
        new = batch.join(known.select("update_id"), "update_id", "left_anti").withColumn("new", F.lit(True))
        changed = price_history(known.unionByName(new), products, mark="new")
        revised = changed.withColumns({"revision": F.lit(batch_id).cast("bigint"), "bucket": bucket})
        write_batch(revised.repartition("bucket"), history_folder, batch_id, partition_by=["bucket"])

    run_until_caught_up(updates_feed, process, checkpoint)
    return _latest_revisions(read_partitions(spark, history_folder, "bucket", list(range(PRICE_BUCKETS)), _REVISED))
