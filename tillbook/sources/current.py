"""The shop's tables as the last committed run left them.

The tables in ``base_dir`` are where the shop started. Runs that change the shop publish what they
changed in one folder of versions: the whole next ``stocks``, and the orders and lines they added.
``CurrentTables`` reads through those versions, so the next run, and every report, sees them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.snapshots import committed_versions
from tillbook.session import job_folder
from tillbook.sources.schemas import TABLE_SCHEMAS
from tillbook.sources.tables import RetailTables, read_table, source_files

REPLACED = {"stocks"}
APPENDED = {"store_orders", "order_items"}


def shop_folder(spark: SparkSession, base_dir: str) -> str:
    """Where runs over ``base_dir`` publish the shop's changed tables."""
    return job_folder(spark, "shop", base_dir)


class CurrentTables(RetailTables):
    """Every table under ``base_dir`` with all committed changes. The versions are listed once, when
    the object is made, so all its tables show the same moment."""

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        self.folder = shop_folder(spark, base_dir)
        self.versions = committed_versions(spark, self.folder)

    def published(self, name: str) -> list[str]:
        """The folders that hold ``name``, one for each committed run, oldest first."""
        return [f"{self.folder}/{version}/{name}" for version in self.versions]

    def files(self, name: str) -> DataFrame:
        if name not in REPLACED | APPENDED or not self.versions:
            return super().files(name)
        reader = self.spark.read.schema(TABLE_SCHEMAS[name])
        if name in REPLACED:
            return source_files(reader.parquet(self.published(name)[-1]))
        return super().files(name).unionByName(source_files(reader.parquet(*self.published(name))))

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in REPLACED | APPENDED or not self.versions:
            return super().__getattr__(name)
        if name not in self._cache:
            reader = self.spark.read.schema(TABLE_SCHEMAS[name])
            if name in REPLACED:
                self._cache[name] = reader.parquet(self.published(name)[-1])
            else:
                self._cache[name] = read_table(self.spark, self.base_dir, name).unionByName(reader.parquet(*self.published(name)))
        return self._cache[name]
