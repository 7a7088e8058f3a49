"""Runnable jobs: each takes a session and the folder holding the tables.

These are the entry points a scheduler calls. Each reads the tables it needs from
``base_dir``, runs the DataFrame plan, and returns the result. Maintenance jobs also publish
their new snapshots under the session's storage folder (see ``tillbook.session``) and return
their outcome read back from what was written, so the caller's action never recomputes the
plan. Parameters default to the shop's standard values.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillbook.operators.snapshots import committed_versions, exists, latest_version, new_version, publish, read_marker, write_marker
from tillbook.plans import catalog, inventory, layouts, ledger, maintenance, ordering, pricing, quality, sales, sketches, supply
from tillbook.session import job_folder
from tillbook.sources.current import CurrentTables
from tillbook.sources.schemas import ORDER_ITEMS, STORE_ORDERS, TOTAL
from tillbook.sources.tables import RetailTables, read_table
from tillbook.streaming import catalog as stream_catalog
from tillbook.streaming import logs
from tillbook.streaming import sales as stream_sales
from tillbook.streaming import stock as stream_stock
from tillbook.streaming.feeds import read_feed, table_feed_path

STANDARD_DAY = dt.date(2025, 12, 31)


# Set to "true" to have reports read the tables with all committed changes to the shop.
CURRENT_CONF = "tillbook.read.current"


def _tables(spark: SparkSession, base_dir: str) -> RetailTables:
    current = spark.conf.get(CURRENT_CONF, "false") == "true"
    return CurrentTables(spark, base_dir) if current else RetailTables(spark, base_dir)


def _publish(spark: SparkSession, job: str, base_dir: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    paths = publish(spark, job_folder(spark, job, base_dir), tables)
    return {name: spark.read.parquet(path) for name, path in paths.items()}


# Sales reports.


def customer_spend_status(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return sales.customer_spend_status(t.customers, t.store_orders, t.order_items)


def staff_year_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return sales.staff_year_sales(t.store_orders, t.order_items)


def customer_order_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answers for every customer id named by an order request."""
    t = _tables(spark, base_dir)
    return sales.customer_order_count(t.order_requests, t.customers, t.store_orders)


def order_shipping_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.order_shipping_cost(_tables(spark, base_dir).order_items)


def line_bulk_discount(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.line_bulk_discount(_tables(spark, base_dir).order_items)


def customer_yearly_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return sales.customer_yearly_summary(t.store_orders, t.order_items)


def declining_customers(spark: SparkSession, base_dir: str, year: int = 2025) -> DataFrame:
    """Customers who spent less in ``year`` than the year before, to win them back."""
    t = _tables(spark, base_dir)
    return sales.declining_customers(t.store_orders, t.order_items, year)


def order_history(spark: SparkSession, base_dir: str, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Oldest first, over all dates unless bounded."""
    t = _tables(spark, base_dir)
    return sales.order_history(t.store_orders, t.order_items, start, end)


def order_history_desc(
    spark: SparkSession, base_dir: str, start: dt.date = dt.date(2025, 1, 1), end: dt.date = dt.date(2025, 6, 30)
) -> DataFrame:
    """Newest first."""
    t = _tables(spark, base_dir)
    return sales.order_history(t.store_orders, t.order_items, start, end, newest_first=True)


def staff_bonus_period(
    spark: SparkSession, base_dir: str, start: dt.date = dt.date(2025, 10, 1), end: dt.date = dt.date(2025, 12, 31)
) -> DataFrame:
    t = _tables(spark, base_dir)
    return sales.staff_bonus_period(t.store_orders, t.order_items, start, end)


def staff_bonus_quarter(spark: SparkSession, base_dir: str, as_of: dt.date = dt.date(2025, 11, 15)) -> DataFrame:
    """For the quarter that ``as_of`` lies in."""
    t = _tables(spark, base_dir)
    return sales.staff_bonus_quarter(t.staff, t.store_orders, t.order_items, as_of)


def bonus_rule_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return sales.bonus_rule_comparison(t.staff, t.store_orders, t.order_items, dt.date(2025, 11, 15))


def loyalty_tier_from_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return sales.loyalty_tier_from_orders(t.customers, t.store_orders, t.order_items)


def customer_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return sales.customer_profile(t.customers, t.store_orders, t.order_items)


def order_invoice(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return sales.order_invoice(t.store_orders, t.order_items)


def store_month_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return sales.store_month_sales(t.store_orders, t.order_items)


def category_year_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return sales.category_year_sales(t.store_orders, t.order_items, t.products)


def top_products_by_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return sales.top_products_by_revenue(t.order_items, t.store_orders)


def top_staff_per_store(spark: SparkSession, base_dir: str, year: int = 2025) -> DataFrame:
    t = _tables(spark, base_dir)
    return sales.top_staff_per_store(t.store_orders, t.order_items, year)


def assign_loyalty_tier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publishes the next customers snapshot and returns it."""
    t = _tables(spark, base_dir)
    return _publish(spark, "assign_loyalty_tier", base_dir, {"customers": sales.assign_loyalty_tier(t.customers)})[
        "customers"
    ]


def refresh_customer_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publishes the next customers snapshot, complete, and returns it."""
    t = _tables(spark, base_dir)
    snapshot = sales.refresh_customer_spend(t.customers, t.store_orders, t.order_items)
    return _publish(spark, "refresh_customer_spend", base_dir, {"customers": snapshot})["customers"]


# Stock reports and maintenance.


def stock_level_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return inventory.stock_level_status(_tables(spark, base_dir).stocks)


def store_stock_health(spark: SparkSession, base_dir: str) -> DataFrame:
    return inventory.store_stock_health(_tables(spark, base_dir).stocks)


def reorder_advice(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return inventory.reorder_advice(t.stocks, t.products)


def top_up_low_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    stocks = inventory.top_up_low_stock(_tables(spark, base_dir).stocks)
    return _publish(spark, "top_up_low_stock", base_dir, {"stocks": stocks})["stocks"]


def auto_replenish(spark: SparkSession, base_dir: str) -> DataFrame:
    stocks = inventory.auto_replenish(_tables(spark, base_dir).stocks)
    return _publish(spark, "auto_replenish", base_dir, {"stocks": stocks})["stocks"]


def auto_replenish_by_store(spark: SparkSession, base_dir: str) -> DataFrame:
    stocks = inventory.auto_replenish_by_store(_tables(spark, base_dir).stocks)
    return _publish(spark, "auto_replenish_by_store", base_dir, {"stocks": stocks})["stocks"]


def restock_existing_stocks(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return inventory.restock_existing_stocks(t.restock_requests, t.stocks)


def restock_upsert_stocks(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return inventory.restock_upsert_stocks(t.restock_requests, t.stocks)


def _resumable_restock(spark: SparkSession, base_dir: str, job: str, outcomes_fn, stocks_fn) -> DataFrame:
    """Apply restock requests on top of the last committed stocks of this job.

    Each committed version holds the outcomes of the requests it applied and the stocks
    after them. A rerun applies only requests without an outcome, whatever their ids, so none
    is applied twice and none is missed, and returns every outcome.
    """
    folder = job_folder(spark, job, base_dir)
    t = _tables(spark, base_dir)
    requests, stocks = t.restock_requests, t.stocks
    versions = committed_versions(spark, folder)
    if versions:
        outcomes = spark.read.parquet(*[f"{folder}/{v}/outcomes" for v in versions])
        requests = requests.join(outcomes.select("request_id"), "request_id", "left_anti").select(*requests.columns)
        stocks = spark.read.parquet(f"{folder}/{versions[-1]}/stocks")
        if requests.isEmpty():
            return outcomes
    publish(spark, folder, {"outcomes": outcomes_fn(requests, stocks), "stocks": stocks_fn(requests, stocks)})
    return spark.read.parquet(*[f"{folder}/{v}/outcomes" for v in committed_versions(spark, folder)])


def restock_existing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outcome per restock request; publishes the stocks after them. Resumable."""
    return _resumable_restock(
        spark, base_dir, "restock_existing", inventory.restock_existing, inventory.restock_existing_stocks
    )


def restock_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outcome per restock request with inserts; publishes the stocks after them. Resumable."""
    return _resumable_restock(
        spark, base_dir, "restock_upsert", inventory.restock_upsert, inventory.restock_upsert_stocks
    )


def stock_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Applies the requests that no earlier run has applied to the shop's current stocks, and returns
    every movement so far. Stocks, orders and lines are published together, as the shop's current
    tables: the next run starts from them and gives no order id twice."""
    t = CurrentTables(spark, base_dir)
    restocks, orders = t.restock_requests, t.order_requests
    if t.versions:
        applied = spark.read.parquet(*t.published("ledger"))
        left = lambda requests, kind: requests.join(
            applied.filter(F.col("movement") == kind).select("request_id"), "request_id", "left_anti"
        ).select(*requests.columns)
        restocks, orders = left(restocks, ledger.RESTOCK), left(orders, ledger.ORDER)
    result = ledger.apply_requests(restocks, orders, t.customers, t.products, t.stocks, t.store_orders, t.order_items)
    if not t.versions or not result["ledger"].isEmpty():
        publish(spark, t.folder, result)
    return spark.read.parquet(*CurrentTables(spark, base_dir).published("ledger"))


# Order placement.


def _placement_outputs(result: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """What a placement publishes together: outcomes, the appended order and line rows (the
    next orders and lines tables are the current ones plus these files) and the new stocks."""
    return {k: result[k] for k in ("outcomes", "new_orders", "new_lines", "stocks")}


def place_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Places every valid request dated 2025-12-31; publishes orders, lines and stocks together.

    A later run answers only requests that have no outcome yet. It starts from the stocks of the last
    run and numbers its orders after those placed before. Returns every outcome.
    """
    folder = job_folder(spark, "place_orders", base_dir)
    t = _tables(spark, base_dir)
    requests, orders, stocks = t.order_requests, t.store_orders, t.stocks
    earlier = [f"{folder}/{v}" for v in committed_versions(spark, folder)]
    if earlier:
        outcomes = spark.read.parquet(*[f"{v}/outcomes" for v in earlier])
        requests = requests.join(outcomes.select("request_id"), "request_id", "left_anti").select(*requests.columns)
        if requests.isEmpty():
            return outcomes
        orders = orders.unionByName(spark.read.parquet(*[f"{v}/new_orders" for v in earlier]))
        stocks = spark.read.parquet(f"{earlier[-1]}/stocks")
    result = ordering.place_orders(requests, t.customers, t.products, orders, stocks, STANDARD_DAY)
    publish(spark, folder, _placement_outputs(result))
    return spark.read.parquet(*[f"{folder}/{v}/outcomes" for v in committed_versions(spark, folder)])


def place_orders_all_or_nothing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validates the whole batch first; raises OrderBatchRejected and writes nothing when any
    request names an unknown customer or product."""
    t = _tables(spark, base_dir)
    result = ordering.place_orders_all_or_nothing(
        t.order_requests, t.customers, t.products, t.store_orders, t.stocks, STANDARD_DAY
    )
    return _publish(spark, "place_orders_all_or_nothing", base_dir, _placement_outputs(result))["outcomes"]


def place_orders_stocks(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return ordering.stocks_after_orders(t.order_requests, t.customers, t.products, t.stocks)


# Catalog.


def products_above_price(spark: SparkSession, base_dir: str, threshold: str = "1500.00") -> DataFrame:
    return catalog.products_above_price(_tables(spark, base_dir).products, threshold)


def price_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.price_category(_tables(spark, base_dir).products)


def products_in_price_range(spark: SparkSession, base_dir: str, min_price: str = "300.00", max_price: str = "800.00") -> DataFrame:
    return catalog.products_in_price_range(_tables(spark, base_dir).products, min_price, max_price)


def product_search(
    spark: SparkSession, base_dir: str, name: str | None = "trail", category_id: int | None = None,
    min_price: str | None = "100.00", max_price: str | None = "2000.00", sort_by: str = "product_name", direction: str = "asc",
) -> DataFrame:
    """Products that match every filter given (None: not filtered), sorted by one column."""
    products = _tables(spark, base_dir).products
    return catalog.product_search(products, name, category_id, min_price, max_price, [(sort_by, direction)])


def product_sales_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return catalog.product_sales_summary(t.products, t.order_items, t.store_orders, t.stocks)


def unsold_products(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return catalog.unsold_products(t.products, t.order_items, t.stocks)


def discontinue_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return catalog.discontinue_impact(t.discontinue_requests, t.order_items, t.stocks)


def discontinue_if_unsold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outcome per request; publishes the stocks and products without retired products."""
    t = _tables(spark, base_dir)
    result = catalog.discontinue_if_unsold(t.discontinue_requests, t.order_items, t.stocks, t.products)
    return _publish(spark, "discontinue_if_unsold", base_dir, result)["outcomes"]


def discontinue_with_replacement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outcome per request; publishes order lines, stocks and products together."""
    t = _tables(spark, base_dir)
    result = catalog.discontinue_with_replacement(t.discontinue_requests, t.order_items, t.stocks, t.products)
    return _publish(spark, "discontinue_with_replacement", base_dir, result)["outcomes"]


def discontinue_with_replacement_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return catalog.lines_after_retirement(t.discontinue_requests, t.order_items)


def guarded_category_delete(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outcome per delete request; publishes the categories left."""
    t = _tables(spark, base_dir)
    result = catalog.guarded_category_delete(t.category_deletes, t.categories, t.products)
    return _publish(spark, "guarded_category_delete", base_dir, result)["outcomes"]


def price_history_changed_only(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return catalog.price_history_changed_only(t.price_updates, t.products)


def price_history_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return catalog.price_history_summary(t.price_updates, t.products)


# Ingestion and data quality.


def ingest_store_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publishes the judged order feed, partitioned by outcome (clean or quarantine, with the
    reason) and order month, from one evaluation; returns the clean table. A rerun publishes
    a new version, which replaces the last one."""
    feed = read_table(spark, base_dir, "store_orders", strict=True)
    judged = (
        quality.judged_store_orders(feed, _tables(spark, base_dir).customers)
        .withColumn("order_month", F.trunc("order_date", "month"))
        .repartitionByRange("outcome", "order_month", "order_id")
    )
    paths = publish(
        spark,
        job_folder(spark, "ingest_store_orders", base_dir),
        {"orders": judged},
        partition_by={"orders": ["outcome", "order_month"]},
    )
    return _outcome_rows(spark, f"{paths['orders']}/outcome=clean", STORE_ORDERS).select(*quality.STORE_ORDER_COLUMNS)


def ingest_order_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publishes the judged order lines partitioned by outcome (usable with line value, or
    quarantine with the reason) from one evaluation; returns the usable lines."""
    t = _tables(spark, base_dir)
    feed = read_table(spark, base_dir, "order_items", strict=True)
    judged = quality.judged_order_items(feed, t.store_orders, t.products)
    paths = publish(
        spark, job_folder(spark, "ingest_order_items", base_dir), {"lines": judged}, partition_by={"lines": ["outcome"]}
    )
    usable = StructType(ORDER_ITEMS.fields + [StructField("line_value", TOTAL, True)])
    return _outcome_rows(spark, f"{paths['lines']}/outcome=usable", usable).select(*quality.LINE_COLUMNS, "line_value")


def _outcome_rows(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of one outcome partition; none when the feed produced no such rows."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def referential_integrity_report(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return quality.referential_integrity_report(
        t.store_orders, t.order_items, t.customers, t.products, t.stocks, t.staff, t.categories
    )


def customer_email_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.customer_email_duplicates(_tables(spark, base_dir).customers)


def staff_store_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return quality.staff_store_mismatch(t.store_orders, t.staff)


def price_update_burst(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.price_update_burst(_tables(spark, base_dir).price_edits)


def late_order_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.late_order_arrivals(_tables(spark, base_dir).store_orders)


def order_status_by_store(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.order_status_by_store(_tables(spark, base_dir).store_orders)


# Lookup layouts.


def _layout(spark: SparkSession, job: str, base_dir: str, table: str, write: Callable[[DataFrame, str], None]) -> str:
    """Folder of a table's lookup copy, written anew only if the table's files have changed since. A
    half written copy is never read and never in the way."""
    tables = _tables(spark, base_dir)
    root, state = job_folder(spark, job, base_dir), tables.state(table)
    latest = latest_version(spark, root)
    if latest is None or read_marker(spark, latest) != state:
        latest = new_version(root)
        write(getattr(tables, table), f"{latest}/layout")
        write_marker(spark, latest, text=state)
    return f"{latest}/layout"


def customers_by_email(spark: SparkSession, base_dir: str, email: str | None = None) -> DataFrame:
    """Customers by e-mail address from a copy laid out for it: those with ``email``, or all."""
    path = _layout(spark, "customers_by_email", base_dir, "customers", layouts.write_customers_by_email)
    return layouts.customers_by_email(spark, path, email)


def products_by_category_brand(spark: SparkSession, base_dir: str, category_id: int = 1, brand_id: int | None = None) -> DataFrame:
    """Products of a category, and of a brand if given, from a copy laid out for it."""
    path = _layout(spark, "products_by_category_brand", base_dir, "products", layouts.write_products_by_category_brand)
    return layouts.products_by_category_brand(spark, path, category_id, brand_id)


def orders_by_date(
    spark: SparkSession, base_dir: str, from_date: dt.date = dt.date(2025, 10, 1), to_date: dt.date = dt.date(2025, 12, 31)
) -> DataFrame:
    """Orders of a range of dates, from a copy by month in which only changed months are rewritten."""
    tables = _tables(spark, base_dir)
    state = tables.state("store_orders")
    months = layouts.refresh_orders_by_date(tables.store_orders, job_folder(spark, "orders_by_date", base_dir), state)
    return layouts.orders_by_date(spark, months, from_date, to_date)


# Approximate reports.


def approx_buyers_per_product(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return sketches.approx_buyers_per_product(t.order_items, t.store_orders)


def approx_store_month_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return sketches.approx_store_month_customers(_tables(spark, base_dir).store_orders)


def order_total_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return sketches.order_total_quantiles(t.store_orders, t.order_items)


def heavy_hitter_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return sketches.heavy_hitter_products(_tables(spark, base_dir).order_items)


def loyalty_tier_upgrades(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return sales.loyalty_tier_upgrades(t.customers, t.store_orders, t.order_items)


# Change-driven jobs over streams. Each reads its feed from the table's files, keeps its
# checkpoint and output under the job folder, and returns the output so far.


def _stream_folder(spark: SparkSession, job: str, base_dir: str) -> str:
    return job_folder(spark, job, base_dir)


def customer_welcome_log(spark: SparkSession, base_dir: str) -> DataFrame:
    folder = _stream_folder(spark, "customer_welcome_log", base_dir)
    feed = read_feed(spark, table_feed_path(base_dir, "customers"), "customers")
    return logs.run_customer_welcome_log(feed, f"{folder}/log", f"{folder}/checkpoint")


def order_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    folder = _stream_folder(spark, "order_audit", base_dir)
    feed = read_feed(spark, table_feed_path(base_dir, "store_orders"), "store_orders")
    return logs.run_order_audit(feed, f"{folder}/log", f"{folder}/checkpoint")


def price_history(spark: SparkSession, base_dir: str) -> DataFrame:
    folder = _stream_folder(spark, "price_history", base_dir)
    feed = read_feed(spark, table_feed_path(base_dir, "price_updates"), "price_updates")
    return logs.run_price_history(
        feed, _tables(spark, base_dir).products, f"{folder}/history", f"{folder}/checkpoint"
    )


def apply_price_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    folder = _stream_folder(spark, "apply_price_updates", base_dir)
    feed = read_feed(spark, table_feed_path(base_dir, "price_updates"), "price_updates")
    return stream_catalog.run_apply_price_updates(
        feed, _tables(spark, base_dir).products, f"{folder}/state", f"{folder}/products", f"{folder}/checkpoint"
    )


def reduce_stock_for_items(spark: SparkSession, base_dir: str) -> DataFrame:
    folder = _stream_folder(spark, "reduce_stock_for_items", base_dir)
    t = _tables(spark, base_dir)
    feed = read_feed(spark, table_feed_path(base_dir, "order_items"), "order_items")
    return stream_stock.run_reduce_stock_for_items(
        feed, t.store_orders, t.stocks, f"{folder}/taken", f"{folder}/checkpoint"
    )


def loyalty_tier_upgrades_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tier changes kept current from the order feed, with every customer's running total."""
    folder = _stream_folder(spark, "loyalty_tier_upgrades_stream", base_dir)
    t = _tables(spark, base_dir)
    feed = read_feed(spark, table_feed_path(base_dir, "store_orders"), "store_orders")
    return stream_sales.run_loyalty_tier_upgrades(
        feed, t.customers, t.order_items, f"{folder}/state", f"{folder}/changes", f"{folder}/checkpoint"
    )


def store_daily_sales_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    folder = _stream_folder(spark, "store_daily_sales_stream", base_dir)
    orders = read_feed(spark, table_feed_path(base_dir, "store_orders"), "store_orders")
    lines = read_feed(spark, table_feed_path(base_dir, "order_items"), "order_items")
    return stream_sales.run_store_daily_sales(
        orders, lines, f"{folder}/state", f"{folder}/daily", f"{folder}/checkpoint"
    )


def stock_level_alerts_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    folder = _stream_folder(spark, "stock_level_alerts_stream", base_dir)
    t = _tables(spark, base_dir)
    lines = read_feed(spark, table_feed_path(base_dir, "order_items"), "order_items")
    restocks = read_feed(spark, table_feed_path(base_dir, "restock_requests"), "restock_requests")
    return stream_stock.run_stock_level_alerts(
        lines, restocks, t.store_orders, t.stocks, f"{folder}/state", f"{folder}/alerts", f"{folder}/checkpoint"
    )


def nightly_store_maintenance(spark: SparkSession, base_dir: str) -> DataFrame:
    """The day's restocks, order placement, stock decrement, replenishment and logs for
    2025-12-31, restartable; returns each stage's outputs with row counts."""
    folder = job_folder(spark, "nightly_store_maintenance", base_dir)
    return maintenance.nightly_store_maintenance(spark, base_dir, folder, STANDARD_DAY)


def customer_total_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return sales.customer_total_drift(t.customers, t.store_orders, t.order_items)


def stale_loyalty_tiers(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.stale_loyalty_tiers(_tables(spark, base_dir).customers)


def restock_backlog(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return quality.restock_backlog(t.restock_requests, t.stocks)


# Supply and prices.


def days_of_supply(spark: SparkSession, base_dir: str, as_of: dt.date = STANDARD_DAY) -> DataFrame:
    t = _tables(spark, base_dir)
    return supply.days_of_supply(t.stocks, t.store_orders, t.order_items, as_of)


def backorders(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return supply.backorders(t.stocks, t.store_orders, t.order_items)


def stock_transfer_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    return supply.stock_transfer_plan(_tables(spark, base_dir).stocks)


def off_price_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return pricing.off_price_lines(t.order_items, t.store_orders, t.price_updates, t.products)


def price_period_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return pricing.price_period_sales(t.products, t.price_updates, t.store_orders, t.order_items)


def customer_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.customer_retention(_tables(spark, base_dir).store_orders)
