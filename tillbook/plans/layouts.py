"""Parquet copies arranged for one access path each, and the lookups that read them.

Range-partitioning and sorting by the lookup key (with a unique tie-breaker, so one hot key
still spreads over several files) makes each file and row group cover a narrow key range,
so Parquet min/max statistics skip almost everything on a point or range probe;
partitioning by a low-cardinality key lets the planner skip whole folders. A layout
never changes a result: a lookup equals the same filter on the source.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.functions import rules
from tillbook.operators.snapshots import latest_version, new_version, read_marker, write_marker
from tillbook.sources.schemas import PRODUCTS, STORE_ORDERS
from tillbook.sources.tables import distinct_orders

EMAIL_LAYOUT_COLUMNS = ["email_key", "customer_id", "full_name", "email"]
ORDER_DATE_COLUMNS = ["order_id", "order_date", "customer_id", "store_id", "order_status"]


def _files_for(df: DataFrame, rows_per_file: int) -> int:
    return max(1, -(-df.count() // rows_per_file))


def write_customers_by_email(customers: DataFrame, path: str, *, rows_per_file: int = 1_000_000) -> None:
    """Customers with an e-mail, keyed by the trimmed lower-cased address, sorted by key.

    Each file also carries a Parquet bloom filter on the key, so a point probe skips row
    groups whose key range covers the probe without holding it.
    """
    keyed = customers.filter(F.col("email").isNotNull()).select(
        rules.email_key("email").alias("email_key"), "customer_id", "full_name", "email"
    )
    (
        keyed.repartitionByRange(_files_for(keyed, rows_per_file), "email_key", "customer_id")
        .sortWithinPartitions("email_key", "customer_id")
        .write.mode("errorifexists")
        .option("parquet.bloom.filter.enabled#email_key", "true")
        .parquet(path)
    )


def customers_by_email(spark: SparkSession, path: str, email: str | None = None) -> DataFrame:
    """Read the e-mail layout; with ``email``, only the customers whose key matches it."""
    layout = spark.read.parquet(path).select(*EMAIL_LAYOUT_COLUMNS)
    if email is None:
        return layout
    return layout.filter(F.col("email_key") == rules.email_key(F.lit(email)))


def write_products_by_category_brand(products: DataFrame, path: str, *, rows_per_file: int = 1_000_000) -> None:
    """Products partitioned by category (NULL its own folder), sorted by brand inside.

    Range-partitioning on (category, brand, product) splits a large category over several
    files instead of one task, and keeps each file's brands contiguous.
    """
    (
        products.repartitionByRange(_files_for(products, rows_per_file), "category_id", "brand_id", "product_id")
        .sortWithinPartitions("category_id", "brand_id", "product_id")
        .write.mode("errorifexists")
        .partitionBy("category_id")
        .parquet(path)
    )


def products_by_category_brand(
    spark: SparkSession, path: str, category_id: int, brand_id: int | None = None
) -> DataFrame:
    """Products of one category, optionally of one brand, read from the layout."""
    layout = spark.read.schema(PRODUCTS).parquet(path)
    found = layout.filter(F.col("category_id") == F.lit(category_id))
    if brand_id is not None:
        found = found.filter(F.col("brand_id") == F.lit(brand_id))
    return found.select(*[f.name for f in PRODUCTS.fields])


def month_digests(store_orders: DataFrame) -> dict[str, str]:
    """For each month with orders, a text that changes whenever the month's orders do. One small
    row per month comes back; the orders are not shuffled. Orders without a date are in no range."""
    content = F.xxhash64(*ORDER_DATE_COLUMNS).cast("decimal(20,0)")
    months = store_orders.filter("order_date IS NOT NULL").groupBy(_month().alias("month")).agg(F.count("*").alias("n"), F.sum(content).alias("digest"))
    return {str(r.month): f"{r.n} rows {r.digest}" for r in months.collect()}


def _month() -> Column:
    return F.trunc("order_date", "month")


def write_orders_by_date(store_orders: DataFrame, path: str, months: list[str] | None = None, *, rows_per_file: int = 1_000_000) -> None:
    """Distinct orders, five columns, partitioned by order month and sorted by date inside; with
    ``months``, only the orders of those."""
    wanted = store_orders if months is None else store_orders.filter(_month().isin([dt.date.fromisoformat(m) for m in months]))
    narrow = distinct_orders(wanted, *ORDER_DATE_COLUMNS[1:]).withColumn("order_month", _month())
    (
        narrow.repartitionByRange(_files_for(narrow, rows_per_file), "order_date", "order_id")
        .sortWithinPartitions("order_date", "order_id")
        .write.mode("errorifexists")
        .partitionBy("order_month")
        .parquet(path)
    )


def refresh_orders_by_date(store_orders: DataFrame, root: str, source_state: str) -> dict[str, str]:
    """Bring the order-date copy under ``root`` up to date; returns the folder of each month.

    Nothing is read if ``source_state`` is that of the last refresh. Otherwise the months whose
    orders differ from their copy are written anew, and the folders of all others stay in use.
    """
    spark = store_orders.sparkSession
    latest = latest_version(spark, root)
    known = json.loads(read_marker(spark, latest) or "{}") if latest else {}
    copied = known.get("months", {})
    if known.get("source") != source_state:
        found = month_digests(store_orders)
        changed = [month for month, digest in found.items() if copied.get(month, [None])[0] != digest]
        version = new_version(root)
        if changed:
            write_orders_by_date(store_orders, f"{version}/layout", changed)
        copied = {month: [found[month], f"{version}/layout/order_month={month}"] for month in changed} | {
            month: copied[month] for month in found if month not in changed
        }
        write_marker(spark, version, text=json.dumps({"source": source_state, "months": copied}))
    return {month: folder for month, (_, folder) in copied.items()}


def orders_by_date(spark: SparkSession, months: dict[str, str], from_date: dt.date, to_date: dt.date) -> DataFrame:
    """Orders dated within [from_date, to_date], reading only the ``months`` that overlap."""
    schema = StructType([STORE_ORDERS[name] for name in ORDER_DATE_COLUMNS])
    first, last = from_date.replace(day=1).isoformat(), to_date.isoformat()
    folders = [folder for month, folder in months.items() if first <= month <= last]
    layout = spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
    return layout.filter(F.col("order_date").between(F.lit(from_date), F.lit(to_date)))
