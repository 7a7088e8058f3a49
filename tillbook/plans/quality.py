"""Ingestion with quarantine, integrity checks and data-quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions import rules
from tillbook.functions.money import as_total, line_value
from tillbook.operators.lineage import checkpointed
from tillbook.sources.schemas import STORE_ORDERS
from tillbook.sources.tables import distinct_orders, looked_up

STORE_ORDER_COLUMNS = [f.name for f in STORE_ORDERS.fields]
LINE_COLUMNS = ["order_id", "product_id", "quantity", "unit_price"]


def judged_store_orders(store_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """The raw order feed judged once: one row per order_id with ``outcome`` 'clean' or
    'quarantine' and the quarantine ``reason`` (NULL or unknown customer).

    Clean rows have their status trimmed and, when it names a known state in any letter
    case, written in its canonical spelling. Writing this one frame partitioned by outcome
    produces both tables from a single evaluation.
    """
    orders = store_orders.dropDuplicates(["order_id"])
    known = customers.select("customer_id", F.lit(True).alias("_known"))
    reason = F.when(F.col("customer_id").isNull(), "missing customer").when(F.col("_known").isNull(), "unknown customer")
    status = rules.normalized_status("order_status", keep_unknown_as_stored=False)
    return (
        orders.join(known, "customer_id", "left")
        .withColumn("reason", reason)
        .select(
            *[
                F.when(F.col("reason").isNull(), status).otherwise(F.col("order_status")).alias("order_status")
                if c == "order_status"
                else F.col(c)
                for c in STORE_ORDER_COLUMNS
            ],
            "reason",
            F.when(F.col("reason").isNull(), "clean").otherwise("quarantine").alias("outcome"),
        )
    )


def ingest_store_orders(store_orders: DataFrame, customers: DataFrame) -> dict[str, DataFrame]:
    """Clean orders table from the raw order feed, and the quarantine with reasons.

    Redelivered rows (same order_id) collapse to one; orders with a NULL or unknown customer
    go to the quarantine. Returns ``clean`` and ``quarantine``.
    """
    judged = judged_store_orders(store_orders, customers)
    return {
        "clean": judged.filter(F.col("outcome") == "clean").select(*STORE_ORDER_COLUMNS),
        "quarantine": judged.filter(F.col("outcome") == "quarantine").select(*STORE_ORDER_COLUMNS, "reason"),
    }


def judged_order_items(order_items: DataFrame, store_orders: DataFrame, products: DataFrame) -> DataFrame:
    """Every order line judged once, with ``line_value`` for usable lines, the ``reason`` of
    the first failed check otherwise, and ``outcome`` 'usable' or 'quarantine'.

    Checks, first failure wins: unknown order, unknown product, bad quantity (NULL or not
    above 0), bad price (NULL or negative). Identical rows are judged one by one.
    """
    orders = looked_up(distinct_orders(store_orders).withColumn("_order_known", F.lit(True)))
    known_products = looked_up(products.select("product_id", F.lit(True).alias("_product_known")))
    judged = order_items.join(orders, "order_id", "left").join(known_products, "product_id", "left")
    reason = (
        F.when(F.col("_order_known").isNull(), "unknown order")
        .when(F.col("_product_known").isNull(), "unknown product")
        .when(F.col("quantity").isNull() | (F.col("quantity") <= 0), "bad quantity")
        .when(F.col("unit_price").isNull() | (F.col("unit_price") < 0), "bad price")
    )
    return judged.withColumn("reason", reason).select(
        *LINE_COLUMNS,
        F.when(F.col("reason").isNull(), as_total(line_value())).alias("line_value"),
        "reason",
        F.when(F.col("reason").isNull(), "usable").otherwise("quarantine").alias("outcome"),
    )


def ingest_order_items(order_items: DataFrame, store_orders: DataFrame, products: DataFrame) -> dict[str, DataFrame]:
    """Usable order lines with their line value, and the rest quarantined with a reason."""
    judged = judged_order_items(order_items, store_orders, products)
    return {
        "usable": judged.filter(F.col("outcome") == "usable").select(*LINE_COLUMNS, "line_value"),
        "quarantine": judged.filter(F.col("outcome") == "quarantine").select(*LINE_COLUMNS, "reason"),
    }


def _flag(df: DataFrame, key: str, name: str) -> DataFrame:
    return df.select(key).distinct().withColumn(name, F.lit(True))


def _as_check_rows(counts: DataFrame, names: list[str]) -> DataFrame:
    """One (check_name, violations) row per named column of a one-row counts frame."""
    pairs = ", ".join(f"'{n}', CAST({n} AS BIGINT)" for n in names)
    return counts.selectExpr(f"stack({len(names)}, {pairs}) AS (check_name, violations)")


def referential_integrity_report(
    store_orders: DataFrame,
    order_items: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    stocks: DataFrame,
    staff: DataFrame,
    categories: DataFrame,
) -> DataFrame:
    """One row per integrity check with the number of rows breaking it (zeros listed).

    Passes: the de-duplicated orders (materialized once) with their customer, staff and line
    flags; the order lines with their order and product flags; and the two small dimension
    checks. Each big table is scanned and shuffled once.
    """
    orders = checkpointed(distinct_orders(store_orders, "customer_id", "staff_id"))
    raw_rows = store_orders.agg(F.count(F.lit(1))).scalar()
    order_checks = (
        orders.join(_flag(customers, "customer_id", "_customer"), "customer_id", "left")
        .join(_flag(staff, "staff_id", "_staff"), "staff_id", "left")
        .join(_flag(order_items, "order_id", "_lines"), "order_id", "left")
        .agg(
            F.count(F.when(F.col("_customer").isNull(), 1)).alias("order_unknown_customer"),
            F.count(F.when(F.col("staff_id").isNotNull() & F.col("_staff").isNull(), 1)).alias("order_unknown_staff"),
            F.count(F.when(F.col("_lines").isNull(), 1)).alias("order_without_lines"),
            F.count(F.lit(1)).alias("_orders"),
        )
        .withColumn("order_repeated_rows", raw_rows - F.col("_orders"))
    )
    line_checks = (
        order_items.select("order_id", "product_id")
        .join(orders.select("order_id", F.lit(True).alias("_order")), "order_id", "left")
        .join(_flag(products, "product_id", "_product"), "product_id", "left")
        .agg(
            F.count(F.when(F.col("_order").isNull(), 1)).alias("line_unknown_order"),
            F.count(F.when(F.col("_product").isNull(), 1)).alias("line_unknown_product"),
        )
    )
    stock_check = stocks.join(products.select("product_id"), "product_id", "left_anti").agg(
        F.count(F.lit(1)).alias("stock_unknown_product")
    )
    category_check = (
        products.filter(F.col("category_id").isNotNull())
        .join(categories.select("category_id"), "category_id", "left_anti")
        .agg(F.count(F.lit(1)).alias("product_unknown_category"))
    )
    return (
        _as_check_rows(
            order_checks, ["order_unknown_customer", "order_unknown_staff", "order_repeated_rows", "order_without_lines"]
        )
        .unionByName(_as_check_rows(line_checks, ["line_unknown_order", "line_unknown_product"]))
        .unionByName(_as_check_rows(stock_check, ["stock_unknown_product"]))
        .unionByName(_as_check_rows(category_check, ["product_unknown_category"]))
    )


def customer_email_duplicates(customers: DataFrame) -> DataFrame:
    """E-mail keys (trimmed, lower-cased) held by two or more customers, with their ids."""
    keyed = customers.filter(F.col("email").isNotNull()).select(rules.email_key("email").alias("email_key"), "customer_id")
    return (
        keyed.groupBy("email_key")
        .agg(F.count(F.lit(1)).alias("customer_count"), F.array_sort(F.collect_set("customer_id")).alias("customer_ids"))
        .filter(F.col("customer_count") >= 2)
    )


def late_order_arrivals(store_orders: DataFrame, threshold_days: int = 2) -> DataFrame:
    """Orders that arrived more than ``threshold_days`` calendar days after their order date."""
    orders = distinct_orders(store_orders, "store_id", "order_date", "created_at")
    delay = F.datediff(F.to_date("created_at"), F.col("order_date"))
    return orders.select("order_id", "store_id", "order_date", "created_at", delay.cast("int").alias("delay_days")).filter(
        F.col("delay_days") > threshold_days
    )


def order_status_by_store(store_orders: DataFrame) -> DataFrame:
    """Orders per store and normalized status (unknown values as stored, NULL a group)."""
    orders = distinct_orders(store_orders, "store_id", "order_status")
    return orders.groupBy("store_id", rules.normalized_status("order_status").alias("status")).agg(
        F.count(F.lit(1)).alias("order_count")
    )


def stale_loyalty_tiers(customers: DataFrame) -> DataFrame:
    """Customers whose stored loyalty_tier is not the tier their stored total_spent gives.

    Spelling counts (a stored 'gold' is stale), and a NULL stored tier is stale too, since
    every total maps to a tier. Re-assigning tiers clears the report.
    """
    expected = rules.tier_from_stored_total("total_spent")
    return customers.select(
        "customer_id", "total_spent", F.col("loyalty_tier").alias("stored_tier"), expected.alias("expected_tier")
    ).filter(~F.col("stored_tier").eqNullSafe(F.col("expected_tier")))


def restock_backlog(restock_requests: DataFrame, stocks: DataFrame) -> DataFrame:
    """Restock requests that name a (store, product) pair without a stock row, per pair.

    Restocking existing rows reports these as not found; buyers review them to decide
    whether the pair should be stocked. Quantities are the non-NULL requested amounts.
    """
    orphans = restock_requests.join(stocks.select("store_id", "product_id"), ["store_id", "product_id"], "left_anti")
    return orphans.groupBy("store_id", "product_id").agg(
        F.count(F.lit(1)).alias("request_count"),
        F.sum("restock_qty").cast("bigint").alias("requested_qty"),
        F.min("requested_at").alias("first_requested_at"),
        F.max("requested_at").alias("last_requested_at"),
    )


def staff_store_mismatch(store_orders: DataFrame, staff: DataFrame) -> DataFrame:
    """Orders taken by a staff member at a store other than their own.

    Orders without a known staff member, and staff without a store, give no row.
    """
    orders = distinct_orders(store_orders, "staff_id", "order_date", "store_id").filter(F.col("staff_id").isNotNull())
    own = staff.select("staff_id", F.col("store_id").alias("staff_store_id"))
    return (
        orders.join(own, "staff_id")
        .filter(F.col("store_id") != F.col("staff_store_id"))
        .select("order_id", "staff_id", "order_date", F.col("store_id").alias("order_store_id"), "staff_store_id")
    )


def price_update_burst(price_edits: DataFrame) -> DataFrame:
    """Edits of a product's price that share a calendar minute with another edit of it.

    Copies of an edit count once. Edits of one minute are counted in small groups, so a product
    that is edited very often is spread over its minutes.
    """
    edits = price_edits.dropDuplicates(["edit_id"]).withColumn("burst_minute", F.expr("edited_at - make_dt_interval(0, 0, 0, extract(second FROM edited_at))"))
    in_minute = Window.partitionBy("product_id", "burst_minute")
    return (
        edits.withColumn("edits_in_burst", F.count(F.lit(1)).over(in_minute))
        .filter(F.col("edits_in_burst") > 1)
        .select("product_id", "burst_minute", "edits_in_burst", "edit_id", "list_price", "edited_at", "edited_by")
    )
