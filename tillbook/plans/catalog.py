"""Catalog reports, product search, product retirement, category deletes and price history."""

from __future__ import annotations

import decimal
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions import messages, rules
from tillbook.functions.money import as_price, as_total, line_value, money
from tillbook.operators.lineage import checkpointed
from tillbook.operators.relabel import carrying_segments, final_labels
from tillbook.operators.scan import keyed_scan
from tillbook.sources.schemas import PRODUCTS
from tillbook.sources.tables import with_orders

PRODUCT_COLUMNS = [f.name for f in PRODUCTS.fields]


def products_above_price(products: DataFrame, threshold: decimal.Decimal | str = "1500.00") -> DataFrame:
    """One row: how many products are priced strictly above ``threshold``."""
    t = decimal.Decimal(str(threshold)).quantize(decimal.Decimal("0.01"))
    count = products.filter(F.col("list_price") > F.lit(t)).agg(F.count(F.lit(1)).alias("product_count"))
    return count.select(
        as_price(F.lit(t)).alias("threshold"),
        "product_count",
        F.format_string(
            messages.PRODUCTS_ABOVE_MESSAGE.format(threshold=t, count="%s"), F.col("product_count").cast("string")
        ).alias("message"),
    )


def price_category(products: DataFrame) -> DataFrame:
    """Every product with its list-price band."""
    return products.select(
        "product_id", "product_name", "list_price", rules.price_category("list_price").alias("price_category")
    )


def products_in_price_range(products: DataFrame, min_price, max_price) -> DataFrame:
    """Products priced within inclusive bounds; a missing or reversed bound matches nothing."""
    cols = ["product_id", "product_name", "list_price", "brand_id", "category_id"]
    if min_price is None or max_price is None or decimal.Decimal(str(min_price)) > decimal.Decimal(str(max_price)):
        return products.select(*cols).filter(F.lit(False))
    lo, hi = decimal.Decimal(str(min_price)), decimal.Decimal(str(max_price))
    return products.filter(F.col("list_price").between(F.lit(lo), F.lit(hi))).select(*cols)


def _like_pattern(text: str) -> str:
    """A contains-pattern where % and _ in ``text`` stay wildcards and all else is literal."""
    return "%" + text.replace("\\", "\\\\") + "%"


def product_search(
    products: DataFrame,
    name: str | None = None,
    category_id: int | None = None,
    min_price=None,
    max_price=None,
    sort: Sequence[tuple[str, str]] = (("product_name", "asc"),),
) -> DataFrame:
    """Products matching every given filter, sorted by caller-chosen product columns.

    Name matching ignores letter case (no accent folding, no trimming); % and _ in ``name``
    match any run of characters and any one character. Price bounds are inclusive, so NULL
    prices fail them. Text columns sort case-insensitively; product_id breaks ties.
    """
    df = products
    if name is not None:
        df = df.filter(F.col("product_name").ilike(_like_pattern(name)))
    if category_id is not None:
        df = df.filter(F.col("category_id") == F.lit(category_id))
    if min_price is not None:
        df = df.filter(F.col("list_price") >= F.lit(decimal.Decimal(str(min_price))))
    if max_price is not None:
        df = df.filter(F.col("list_price") <= F.lit(decimal.Decimal(str(max_price))))
    keys = []
    types = dict(products.dtypes)
    for column, direction in sort:
        if column not in PRODUCT_COLUMNS:
            raise ValueError(f"cannot sort products by {column!r}; choose one of {PRODUCT_COLUMNS}")
        if direction not in ("asc", "desc"):
            raise ValueError(f"sort direction must be 'asc' or 'desc', not {direction!r}")
        key = F.lower(F.col(column)) if types[column] == "string" else F.col(column)
        keys.append(key.asc() if direction == "asc" else key.desc())
    return df.select(*PRODUCT_COLUMNS).orderBy(*keys, F.col("product_id").asc())


def product_sales_summary(
    products: DataFrame, order_items: DataFrame, store_orders: DataFrame, stocks: DataFrame
) -> DataFrame:
    """Per product: units sold and revenue over lines of known orders, price band, and stock
    on hand over all stores."""
    sold = (
        with_orders(order_items, store_orders, how="left_semi")
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units"), F.sum(line_value()).alias("revenue"))
    )
    stock = stocks.groupBy("product_id").agg(
        F.sum("quantity").alias("stock_on_hand"), F.count(F.lit(1)).alias("store_count")
    )
    return (
        products.select("product_id", "list_price")
        .join(sold, "product_id", "left")
        .join(stock, "product_id", "left")
        .select(
            "product_id",
            F.coalesce(F.col("units"), F.lit(0)).cast("bigint").alias("units_sold"),
            as_total(F.coalesce(F.col("revenue"), money("0.00"))).alias("revenue"),
            rules.price_category("list_price").alias("price_category"),
            F.col("stock_on_hand").cast("bigint").alias("stock_on_hand"),
            F.coalesce(F.col("store_count"), F.lit(0)).cast("bigint").alias("store_count"),
        )
    )


def _stock_rows(stocks: DataFrame) -> DataFrame:
    return stocks.groupBy("product_id").agg(F.count(F.lit(1)).alias("stock_rows"))


def unsold_products(products: DataFrame, order_items: DataFrame, stocks: DataFrame) -> DataFrame:
    """Products no order line names, with their number of stock rows."""
    named = order_items.select("product_id").distinct()  # a best seller's lines meet no single task
    return (
        products.join(named, "product_id", "left_anti")
        .join(_stock_rows(stocks), "product_id", "left")
        .select(
            "product_id",
            "product_name",
            "category_id",
            "list_price",
            F.coalesce(F.col("stock_rows"), F.lit(0)).cast("bigint").alias("stock_rows"),
        )
    )


def _line_counts(order_items: DataFrame, wanted: DataFrame) -> DataFrame:
    """Lines and revenue per product, only for the product ids in ``wanted``."""
    ids = wanted.select("product_id").distinct()
    return (
        order_items.join(ids, "product_id", "left_semi")
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("line_count"), F.sum(line_value()).alias("revenue"))
    )


def discontinue_impact(requests: DataFrame, order_items: DataFrame, stocks: DataFrame) -> DataFrame:
    """Per retirement request: lines, revenue and stock the product carries; nothing changes."""
    lines = _line_counts(order_items, requests)
    stock = stocks.join(requests.select("product_id").distinct(), "product_id", "left_semi").groupBy("product_id").agg(
        F.sum("quantity").alias("stock_units")
    )
    line_count = F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint")
    return (
        requests.join(lines, "product_id", "left")
        .join(stock, "product_id", "left")
        .select(
            "request_id",
            "product_id",
            "replacement_product_id",
            line_count.alias("line_count"),
            as_total(F.coalesce(F.col("revenue"), money("0.00"))).alias("revenue"),
            F.coalesce(F.col("stock_units"), F.lit(0)).cast("bigint").alias("stock_units"),
            ((line_count > 0) & F.col("replacement_product_id").isNull()).alias("would_refuse"),
        )
    )


def discontinue_if_unsold(
    requests: DataFrame, order_items: DataFrame, stocks: DataFrame, products: DataFrame
) -> dict[str, DataFrame]:
    """Retire each requested product that no order line names.

    Returns ``outcomes`` (request_id, product_id, line_count, status) and the next
    ``stocks`` and ``products`` snapshots without the retired products' rows. Lines never
    change, so request order does not matter.
    """
    counts = _line_counts(order_items, requests)
    line_count = F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint")
    outcomes = requests.join(counts, "product_id", "left").select(
        "request_id",
        "product_id",
        line_count.alias("line_count"),
        F.when(line_count > 0, messages.RETIRE_UNSOLD_REFUSED)
        .otherwise(messages.RETIRE_UNSOLD_DONE)
        .alias("status"),
    )
    # One row per request, materialized once: both snapshots derive from it, so the line
    # counts over all order lines are computed a single time.
    outcomes = checkpointed(outcomes)
    retired = outcomes.filter(F.col("line_count") == 0).select("product_id").distinct()
    return {
        "outcomes": outcomes,
        "stocks": stocks.join(retired, "product_id", "left_anti").select(*stocks.columns),
        "products": products.join(retired, "product_id", "left_anti").select(*products.columns),
    }


def _retirement_events(requests: DataFrame) -> DataFrame:
    return requests.filter(F.col("replacement_product_id").isNotNull()).select(
        F.col("request_id").alias("time"),
        F.col("product_id").alias("source"),
        F.col("replacement_product_id").alias("target"),
    )


def _carrying(requests: DataFrame, order_items: DataFrame) -> DataFrame:
    """Segments during which a requested product's label carries order lines."""
    requested = requests.select(F.col("product_id")).distinct()
    carriers = requested.join(order_items.select("product_id").distinct(), "product_id", "left_semi").select(
        F.col("product_id").alias("label")
    )
    return carrying_segments(_retirement_events(requests), carriers)


def lines_after_retirement(requests: DataFrame, order_items: DataFrame, segments: DataFrame | None = None) -> DataFrame:
    """Order lines after every retirement with a replacement moved lines on, in request order.

    A line can move along a chain: to B, then on with B's later request.
    """
    segments = segments if segments is not None else _carrying(requests, order_items)
    moved = final_labels(segments).select(F.col("label").alias("product_id"), "final")
    return order_items.join(moved, "product_id", "left").select(
        "order_id",
        F.coalesce(F.col("final"), F.col("product_id")).alias("product_id"),
        "quantity",
        "unit_price",
    )


def discontinue_with_replacement(
    requests: DataFrame, order_items: DataFrame, stocks: DataFrame, products: DataFrame
) -> dict[str, DataFrame]:
    """Retire products in request_id order, moving their lines to a given replacement.

    A request without a replacement is refused while some line currently names its product
    (lines may have arrived there from earlier retirements). Every other request succeeds:
    its product's lines move to the replacement (a self-replacement leaves them), and its
    stock and product rows are deleted. Returns ``outcomes`` (request_id, product_id,
    status) and the next ``order_items``, ``stocks`` and ``products`` snapshots.
    """
    segments = _carrying(requests, order_items)
    unreplaced = requests.filter(F.col("replacement_product_id").isNull()).select("request_id", "product_id")
    holding = segments.select(F.col("label").alias("product_id"), "start", "end")
    refused = (
        unreplaced.join(holding, "product_id")
        .filter((F.col("start") < F.col("request_id")) & (F.col("end").isNull() | (F.col("end") > F.col("request_id"))))
        .select("request_id")
        .distinct()
        .withColumn("refused", F.lit(True))
    )
    outcomes = requests.join(refused, "request_id", "left").select(
        "request_id",
        "product_id",
        F.when(F.col("refused"), messages.RETIRE_REFUSED)
        .otherwise(messages.RETIRE_DONE)
        .alias("status"),
    )
    retired = outcomes.filter(F.col("status") == messages.RETIRE_DONE).select("product_id").distinct()
    return {
        "outcomes": outcomes,
        "order_items": lines_after_retirement(requests, order_items, segments),
        "stocks": stocks.join(retired, "product_id", "left_anti").select(*stocks.columns),
        "products": products.join(retired, "product_id", "left_anti").select(*products.columns),
    }


class CategoryDeleteRefused(ValueError):
    """A category delete batch named a category that still has products."""


def guarded_category_delete(
    deletes: DataFrame, categories: DataFrame, products: DataFrame, *, strict: bool = False
) -> dict[str, DataFrame]:
    """Apply category delete requests batch by batch, all or nothing per batch.

    A batch is refused when any of its categories still has products (a NULL category blocks
    nothing). Returns ``outcomes`` (request_id, batch_id, category_id, has_products, deleted,
    message) and the next ``categories`` snapshot without the categories of accepted batches.
    With ``strict=True`` a refused batch raises ``CategoryDeleteRefused`` instead.
    """
    used = products.select("category_id").filter(F.col("category_id").isNotNull()).distinct()
    flagged = deletes.join(used.withColumn("has_products", F.lit(True)), "category_id", "left").withColumn(
        "has_products", F.coalesce(F.col("has_products"), F.lit(False))
    )
    blocked = flagged.groupBy("batch_id").agg(F.max(F.col("has_products").cast("int")).alias("_blocked"))
    outcomes = flagged.join(blocked, "batch_id").select(
        "request_id",
        "batch_id",
        "category_id",
        "has_products",
        (F.col("_blocked") == 0).alias("deleted"),
        F.when(F.col("_blocked") == 1, messages.CATEGORY_IN_USE).alias("message"),
    )
    outcomes = checkpointed(outcomes)
    if strict:
        refused = outcomes.filter(~F.col("deleted")).agg(F.min("batch_id")).first()[0]
        if refused is not None:
            raise CategoryDeleteRefused(f"batch {refused}: {messages.CATEGORY_IN_USE}")
    removed = outcomes.filter("deleted").select("category_id").distinct()
    return {
        "outcomes": outcomes,
        "categories": categories.join(removed, "category_id", "left_anti").select(*categories.columns),
    }


def ordered_price_updates(price_updates: DataFrame, products: DataFrame, *, mark: str | None = None) -> DataFrame:
    """Distinct price updates with the price each replaced, in (updated_at, update_id) order
    per product: the previous update's price, or the catalog price for the first update.

    With ``mark``, a boolean column, only marked updates and the ones right after them are returned.

    Uses a keyed scan chunked by day, so a product updated very often is not one task.
    """
    updates = price_updates.dropDuplicates(["update_id"])
    scanned = keyed_scan(
        updates,
        ["product_id"],
        ["updated_at", "update_id"],
        F.to_date("updated_at"),
        lasts={"_prev": F.struct(F.col("list_price").alias("price"), (F.col(mark) if mark else F.lit(True)).alias("marked"))},
    )
    if mark:
        scanned = scanned.filter(F.col(mark) | F.coalesce("_prev.marked", F.lit(False)))
    catalog = products.select("product_id", F.col("list_price").alias("_catalog_price"))
    old = F.when(F.col("_prev").isNotNull(), F.col("_prev.price")).otherwise(F.col("_catalog_price"))
    return scanned.join(catalog, "product_id", "left").select(
        "update_id",
        "product_id",
        as_price(old).alias("old_price"),
        as_price(F.col("list_price")).alias("new_price"),
        F.col("updated_at").alias("change_date"),
        F.col("updated_by").alias("changed_by"),
    )


def price_history(price_updates: DataFrame, products: DataFrame, *, changed_only: bool = False, mark: str | None = None) -> DataFrame:
    """Price history log rows; history_id is the update's id, stable across replays.

    Every assignment is logged, also one that keeps the price; ``changed_only=True`` keeps
    only those that change it (NULL equals NULL). ``mark`` is as in :func:`ordered_price_updates`.
    """
    ordered = ordered_price_updates(price_updates, products, mark=mark)
    if changed_only:
        ordered = ordered.filter(~F.col("old_price").eqNullSafe(F.col("new_price")))
    return ordered.select(
        F.col("update_id").alias("history_id"), "product_id", "old_price", "new_price", "change_date", "changed_by"
    )


def price_history_changed_only(price_updates: DataFrame, products: DataFrame) -> DataFrame:
    """Only the updates that changed the price (NULL equals NULL)."""
    return ordered_price_updates(price_updates, products).filter(~F.col("old_price").eqNullSafe(F.col("new_price")))


def price_history_summary(price_updates: DataFrame, products: DataFrame) -> DataFrame:
    """Per updated product: update count, changed count, catalog price, last price and user."""
    ordered = ordered_price_updates(price_updates, products)
    position = F.struct("change_date", "update_id")
    summary = ordered.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("update_count"),
        F.count(F.when(~F.col("old_price").eqNullSafe(F.col("new_price")), 1)).alias("changed_count"),
        F.max_by(F.struct("new_price", "changed_by"), position).alias("_last"),
    )
    catalog = products.select("product_id", F.col("list_price").alias("first_price"))
    return summary.join(catalog, "product_id", "left").select(
        "product_id",
        "update_count",
        "changed_count",
        "first_price",
        F.col("_last.new_price").alias("last_price"),
        F.col("_last.changed_by").alias("last_updated_by"),
    )


def latest_prices(price_updates: DataFrame) -> DataFrame:
    """Per product: the price of its last update by (updated_at, update_id), NULL included."""
    return price_updates.groupBy("product_id").agg(
        F.max_by(F.struct("list_price"), F.struct("updated_at", "update_id")).alias("_last")
    ).select("product_id", F.col("_last.list_price").alias("_new_price"))


def apply_price_updates(products: DataFrame, price_updates: DataFrame) -> DataFrame:
    """Next products snapshot with each updated product at its last assigned price.

    Independent of the order rows arrive in; updates of unknown products add nothing.
    """
    latest = latest_prices(price_updates).withColumn("_updated", F.lit(True))
    price = F.when(F.col("_updated"), F.col("_new_price")).otherwise(F.col("list_price"))
    return products.join(latest, "product_id", "left").select(
        *[as_price(price).alias("list_price") if c == "list_price" else F.col(c) for c in PRODUCT_COLUMNS]
    )
