"""Catalog prices kept current from the price update feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.plans.catalog import apply_price_updates
from tillbook.sources.schemas import PRICE_UPDATES
from tillbook.streaming.feeds import latest_batch, latest_batch_before, run_until_caught_up, write_batch


def run_apply_price_updates(
    updates_feed: DataFrame, products: DataFrame, state_folder: str, snapshot_folder: str, checkpoint: str
) -> DataFrame:
    """Merge the latest assigned price of each product into the catalog, batch by batch.

    The state keeps one row per product: its last update by (updated_at, update_id). A batch
    merges its own updates into the previous state by the same rule, which is commutative
    and idempotent, so arrival order and replays do not change the result. Each batch writes
    the state and the products snapshot under its id; returns the newest snapshot.
    """
    spark = updates_feed.sparkSession
    latest_folder = f"{state_folder}/latest"

    def process(batch: DataFrame, batch_id: int) -> None:
        previous = latest_batch_before(spark, latest_folder, batch_id)
        known = batch.select(*[f.name for f in PRICE_UPDATES.fields])
        if previous is not None:
            known = known.unionByName(spark.read.schema(PRICE_UPDATES).parquet(previous))
        position = F.struct("updated_at", "update_id")
        latest = known.groupBy("product_id").agg(F.max_by(F.struct(*PRICE_UPDATES.fieldNames()), position).alias("u"))
        written = write_batch(latest.select("u.*"), latest_folder, batch_id)
        state = spark.read.schema(PRICE_UPDATES).parquet(written)
        write_batch(apply_price_updates(products, state), snapshot_folder, batch_id)

    run_until_caught_up(updates_feed, process, checkpoint)
    newest = latest_batch(spark, snapshot_folder)
    if newest is None:
        return products
    return spark.read.parquet(newest)
