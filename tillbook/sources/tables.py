"""Reading the retail tables and the base views every job shares.

A table lives at ``<base_dir>/<name>.parquet`` (a file or a folder of part files). Reads pass
the declared schema; ``strict=True`` additionally compares it with the stored schema and
fails on any difference, for ingestion jobs that must refuse a changed feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.money import line_value
from tillbook.sources.schemas import TABLE_SCHEMAS


class SchemaMismatch(ValueError):
    """The stored schema of a table differs from its declared schema."""


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, *, strict: bool = False) -> DataFrame:
    """Read one table with its declared schema."""
    schema = TABLE_SCHEMAS[name]
    path = table_path(base_dir, name)
    if strict:
        stored = spark.read.parquet(path).schema
        declared = [(f.name, f.dataType.simpleString()) for f in schema.fields]
        found = [(f.name, f.dataType.simpleString()) for f in stored.fields]
        if declared != found:
            raise SchemaMismatch(f"{name}: declared {declared}, stored {found}")
    return spark.read.schema(schema).parquet(path)


def source_files(table: DataFrame) -> DataFrame:
    """Path, size and time of change of the files that hold rows of ``table``, told by the footers
    alone: no column is read."""
    return table.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_size").alias("size"),
        F.col("_metadata.file_modification_time").alias("changed"),
    ).distinct()


class RetailTables:
    """Lazy access to every table under one base folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._cache: dict[str, DataFrame] = {}

    def files(self, name: str) -> DataFrame:
        """The files a table is read from, with their sizes and times of change."""
        return source_files(read_table(self.spark, self.base_dir, name))

    def state(self, name: str) -> str:
        """A short text that changes whenever the files of a table do."""
        files, digest = self.files(name).agg(F.count("*"), F.bit_xor(F.xxhash64("path", "size", "changed"))).first()
        return f"{files} files {digest}"

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name)
        return self._cache[name]


def distinct_orders(store_orders: DataFrame, *columns: str) -> DataFrame:
    """One row per order_id. Rows sharing an order_id are copies, so any one of them will do.

    Only the requested columns are carried, so the scan reads just those columns.
    """
    cols = ["order_id", *[c for c in columns if c != "order_id"]]
    return store_orders.select(*cols).dropDuplicates(["order_id"])


def looked_up(rows: DataFrame) -> DataFrame:
    """``rows``, to be joined on a key that no two of them share, as the side held in memory.

    Each task keeps its share of ``rows`` in a hash table, and the other side passes it unsorted. Sorting
    that side would take memory for every row of it, and for all rows of a key that much of it has.
    """
    return rows.hint("shuffle_hash")


def with_orders(lines: DataFrame, store_orders: DataFrame, *columns: str, how: str = "inner") -> DataFrame:
    """Order lines, each with the given columns of its order."""
    return lines.join(looked_up(distinct_orders(store_orders, *columns)), "order_id", how)


def order_line_totals(order_items: DataFrame) -> DataFrame:
    """Per order_id: sum of non-NULL line values (NULL if none), line count, lines with a
    value, and units (sum of non-NULL quantities).

    Lines are combined map-side before the shuffle on order_id, so a later join with the
    de-duplicated orders (also hashed on order_id) needs no further exchange.
    """
    value = line_value()
    return order_items.groupBy("order_id").agg(
        F.sum(value).alias("order_value"),
        F.count(F.lit(1)).alias("line_count"),
        F.count(value).alias("valued_lines"),
        F.sum("quantity").alias("units"),
    )
