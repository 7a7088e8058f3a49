"""What executors share: intermediate tables, and this library's code."""

from __future__ import annotations

import shutil
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """Path of a new folder below ``spark.checkpoint.dir``.

    Only a local session may leave that setting out; it then uses a temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
        root = tempfile.mkdtemp(prefix="tillbook-llm-")
        spark.sparkContext.setCheckpointDir(root)
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet and read back: later steps start from the files, also
    after an executor is lost."""
    path = shared_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def send_code(spark: SparkSession) -> None:
    """Send this library to the executors, once for each session, so that their Python workers can
    import it wherever they run. A library that itself came in an archive is there already."""
    package = Path(__file__).resolve().parents[1]
    if package.is_dir() and not any(f.endswith("/tillbook-code.zip") for f in spark.sparkContext.listFiles):
        archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='tillbook-code-')}/tillbook-code", "zip", package.parent, package.name)
        spark.sparkContext.addPyFile(archive)
