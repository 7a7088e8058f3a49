"""Spark session settings and the storage folders jobs write to."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

# Settings the jobs are written for. Adaptive execution re-plans joins from real sizes,
# splits skewed join partitions and coalesces small shuffle partitions. Streams that must know
# every id they have seen keep their state on disk, not in an executor's memory.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}

STORAGE_CONF = "tillbook.storage.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "tillbook") -> SparkSession:
    """A session with the recommended settings, for command-line runs and tests."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def storage_root(spark: SparkSession) -> str:
    """Folder shared by the cluster where jobs write snapshots, logs and stream state.

    Taken from ``tillbook.storage.dir`` when set, else from ``spark.checkpoint.dir``.
    """
    root = spark.conf.get(STORAGE_CONF, None)
    if not root:
        checkpoint = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
        if not checkpoint:
            raise RuntimeError(
                f"set {STORAGE_CONF} or spark.checkpoint.dir to a folder every executor can reach"
            )
        root = checkpoint.rstrip("/") + "/tillbook"
    return root.rstrip("/")


# Raise a job's number when the form of its stored state changes, so that older state is not
# resumed. Jobs not listed are at 1. State of unchanged form is resumed by every later release.
STATE_VERSIONS: dict[str, int] = {
    "stock_level_alerts_stream": 3, "order_audit": 2, "price_history": 2, "reduce_stock_for_items": 2, "nightly_store_maintenance": 2,
    "orders_by_date": 2,
}


def job_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """Folder of one job over one set of inputs, so runs over other inputs never mix."""
    digest = hashlib.sha1("\n".join(inputs).encode()).hexdigest()[:12]
    return f"{storage_root(spark)}/{job}/state{STATE_VERSIONS.get(job, 1)}-{digest}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Give the SparkContext a checkpoint folder under the storage folder when it has none,
    so iterative jobs can cut lineage with ``checkpoint()``."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{storage_root(spark)}/checkpoints")
