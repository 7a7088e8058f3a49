"""Publishing new table snapshots, several tables together or not at all.

Parquet tables cannot be updated in place, so a maintenance job derives every output from the
same input snapshots and writes them into a fresh version folder. A ``_COMMITTED`` marker is
written last; readers take the newest committed version. A failed run leaves only an
uncommitted folder behind and the previous snapshot stays current. Inputs are never
overwritten. One writer per folder is assumed.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

MARKER = "_COMMITTED"


def filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def write_marker(spark: SparkSession, folder: str, name: str = MARKER, text: str = "") -> None:
    fs, hpath, jvm = filesystem(spark, f"{folder}/{name}")
    out = fs.create(hpath, True)
    out.write(bytearray(text.encode()))
    out.close()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = filesystem(spark, path)
    return bool(fs.exists(hpath))


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    """Committed version folders under ``root``, oldest first."""
    fs, hpath, jvm = filesystem(spark, root)
    if not fs.exists(hpath):
        return []
    names = []
    for status in fs.listStatus(hpath):
        if status.isDirectory():
            name = status.getPath().getName()
            if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{root}/{name}/{MARKER}")):
                names.append(name)
    return sorted(names)


def latest_version(spark: SparkSession, root: str) -> str | None:
    versions = committed_versions(spark, root)
    return f"{root}/{versions[-1]}" if versions else None


def new_version(root: str) -> str:
    """Path of a version folder that sorts after all earlier ones."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{root}/v{stamp}-{uuid.uuid4().hex[:8]}"


def publish(spark: SparkSession, root: str, tables: dict[str, DataFrame], *, partition_by: dict[str, list[str]] | None = None) -> dict[str, str]:
    """Write ``tables`` into a new version folder under ``root`` and commit them together.

    Returns the folder of each written table.
    """
    return publish_with_note(spark, root, tables, "", partition_by=partition_by)


def read_published(spark: SparkSession, paths: dict[str, str]) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(path) for name, path in paths.items()}


def read_marker(spark: SparkSession, folder: str, name: str = MARKER) -> str:
    fs, hpath, jvm = filesystem(spark, f"{folder}/{name}")
    stream = fs.open(hpath)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def publish_with_note(
    spark: SparkSession, root: str, tables: dict[str, DataFrame], note: str, *, partition_by: dict[str, list[str]] | None = None
) -> dict[str, str]:
    """``publish`` whose commit marker carries ``note`` (such as the last applied request)."""
    version = new_version(root)
    paths = {}
    for name, df in tables.items():
        path = f"{version}/{name}"
        writer = df.write.mode("errorifexists")
        if partition_by and name in partition_by:
            writer = writer.partitionBy(*partition_by[name])
        writer.parquet(path)
        paths[name] = path
    write_marker(spark, version, text=note)
    return paths
