"""Stock reports and stock maintenance.

Maintenance functions are pure: they take snapshots (and request tables) and return the next
snapshot plus, where the job answers requests, one outcome row per request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions import messages, rules
from tillbook.operators.scan import id_chunk, keyed_scan
from tillbook.sources.tables import with_orders

STOCK_KEY = ["store_id", "product_id"]


def stock_level_status(stocks: DataFrame) -> DataFrame:
    """Every stock row labelled well stocked, moderate or low by its quantity."""
    return stocks.select(*STOCK_KEY, "quantity", rules.stock_status("quantity").alias("status"))


def stock_level_for_pairs(pairs: DataFrame, stocks: DataFrame) -> DataFrame:
    """Label arbitrary (store, product) pairs; a pair without a stock row is low."""
    return (
        pairs.select(*STOCK_KEY)
        .join(stocks, STOCK_KEY, "left")
        .select(*STOCK_KEY, "quantity", rules.stock_status("quantity").alias("status"))
    )


def store_stock_health(stocks: DataFrame) -> DataFrame:
    """Per store: number of stock rows well stocked, moderate and low."""
    q = F.col("quantity")
    return stocks.groupBy("store_id").agg(
        F.count(F.when(q > 20, 1)).alias("well_stocked"),
        F.count(F.when(q.between(10, 20), 1)).alias("moderate"),
        F.count(F.lit(1)).alias("_rows"),
    ).select(
        "store_id",
        "well_stocked",
        "moderate",
        (F.col("_rows") - F.col("well_stocked") - F.col("moderate")).alias("low"),
    )


def reorder_advice(stocks: DataFrame, products: DataFrame) -> DataFrame:
    """Reorder action for every stock row of a known product."""
    return stocks.join(products.select("product_id", "category_id"), "product_id").select(
        *STOCK_KEY, "quantity", rules.reorder_action("quantity", "category_id").alias("action")
    )


def top_up_low_stock(stocks: DataFrame) -> DataFrame:
    """Next stocks snapshot with every quantity below 5 raised in steps of 10 to reach 5."""
    return stocks.select(*STOCK_KEY, rules.topped_up("quantity").alias("quantity"))


def auto_replenish_by_store(stocks: DataFrame) -> DataFrame:
    """Next stocks snapshot where each row gains the reorder amount of its own quantity."""
    q = F.col("quantity")
    return stocks.select(*STOCK_KEY, (q + rules.replenish_increment(q)).cast("int").alias("quantity"))


def auto_replenish(stocks: DataFrame, *, scope: str = "product") -> DataFrame:
    """Next stocks snapshot of the store-order replenishment run.

    ``scope="store"`` gives each row only the increment of its own quantity
    (``auto_replenish_by_store``); the default is the run described below.

    Each product's rows are visited in ascending store_id. At each visit the row's current
    quantity is its stored quantity plus everything added so far for the product, and the
    increment that current quantity earns is added to *every* store's row of the product.
    The fold runs over one array per product, whose length is bounded by the number of
    stores; the product's final addition is then applied to each of its rows.
    """

    if scope == "store":
        return auto_replenish_by_store(stocks)
    if scope != "product":
        raise ValueError(f"scope must be 'product' or 'store', not {scope!r}")

    def step(acc, row):
        return acc + rules.replenish_increment(row["quantity"] + acc)

    added = stocks.groupBy("product_id").agg(
        F.aggregate(F.array_sort(F.collect_list(F.struct("store_id", "quantity"))), F.lit(0), step).alias("added")
    )
    return stocks.join(added, "product_id").select(
        *STOCK_KEY, (F.col("quantity") + F.col("added")).cast("int").alias("quantity")
    )


def _ordered_requests(requests: DataFrame, chunk_width: int) -> DataFrame:
    """Restock requests with, per (store, product) in request_id order: the number of earlier
    requests, the number of earlier NULL amounts and the sum of earlier amounts."""
    return keyed_scan(
        requests.select("request_id", *STOCK_KEY, "restock_qty"),
        STOCK_KEY,
        ["request_id"],
        id_chunk("request_id", chunk_width),
        sums={
            "_earlier": F.lit(1),
            "_nulls_before": F.col("restock_qty").isNull().cast("int"),
            "_added_before": F.col("restock_qty"),
        },
    )


def _with_stored(scanned: DataFrame, stocks: DataFrame) -> DataFrame:
    return scanned.join(stocks.select(*STOCK_KEY, F.col("quantity").alias("_stored")), STOCK_KEY, "left")


def restock_existing(
    requests: DataFrame, stocks: DataFrame, *, chunk_width: int = 4096
) -> DataFrame:
    """Outcome of applying restock requests to existing stock rows in request_id order.

    A request finds its row when the row exists with a non-NULL quantity and no earlier
    request on it carried a NULL amount (which would have stored NULL). Then old_qty is the
    stored quantity plus all earlier amounts and new_qty adds its own; otherwise the status
    is 'Product not found' and nothing changes.
    """
    scanned = _with_stored(_ordered_requests(requests, chunk_width), stocks)
    found = F.col("_stored").isNotNull() & (F.col("_nulls_before") == 0)
    old = F.when(found, F.col("_stored") + F.col("_added_before"))
    return scanned.select(
        "request_id",
        *STOCK_KEY,
        old.cast("int").alias("old_qty"),
        F.when(found, old + F.col("restock_qty")).cast("int").alias("new_qty"),
        F.when(found, messages.RESTOCK_SUCCESS).otherwise(messages.RESTOCK_NOT_FOUND).alias("status"),
    )


def restock_existing_stocks(requests: DataFrame, stocks: DataFrame) -> DataFrame:
    """Stocks after all restock requests were applied to existing rows.

    Order only matters through NULL amounts, which store NULL for good, so a per-pair sum
    and NULL count decide every row. Requests for pairs without a row change nothing.
    """
    totals = requests.groupBy(*STOCK_KEY).agg(
        F.sum("restock_qty").alias("_added"),
        F.count(F.when(F.col("restock_qty").isNull(), 1)).alias("_nulls"),
    )
    q = F.col("quantity")
    new_q = F.when(F.col("_nulls").isNull(), q).when(F.col("_nulls") > 0, F.lit(None)).otherwise(q + F.col("_added"))
    return stocks.join(totals, STOCK_KEY, "left").select(*STOCK_KEY, new_q.cast("int").alias("quantity"))


def restock_upsert(
    requests: DataFrame, stocks: DataFrame, *, chunk_width: int = 4096
) -> DataFrame:
    """Outcome of applying restock requests in request_id order, inserting missing rows.

    A pair's quantity is reset whenever it is NULL or absent: the next request then sets it
    to its own amount, and a NULL amount stores NULL. So before a request, the quantity is
    the sum of the amounts since the latest NULL amount (NULL if no request came since); or,
    with no NULL amount yet, the stored quantity plus all earlier amounts, where a NULL or
    missing stored quantity counts from the first request.
    """
    chunk = id_chunk("request_id", chunk_width)
    first = _ordered_requests(requests, chunk_width)
    reset_point = F.struct(F.col("_earlier").alias("n"), F.col("_added_before").alias("s"))
    marked = keyed_scan(
        first, STOCK_KEY, ["request_id"], chunk,
        lasts={"_reset": F.when(F.col("restock_qty").isNull(), reset_point)},
    )
    scanned = _with_stored(marked, stocks)
    since_reset_count = F.col("_earlier") - F.col("_reset.n") - 1
    since_reset_sum = F.col("_added_before") - F.col("_reset.s")
    old = (
        F.when(F.col("_nulls_before") > 0, F.when(since_reset_count > 0, since_reset_sum))
        .when(F.col("_stored").isNotNull(), F.col("_stored") + F.col("_added_before"))
        .when(F.col("_earlier") > 0, F.col("_added_before"))
    )
    qty = F.col("restock_qty")
    new = F.when(qty.isNull(), F.lit(None)).when(old.isNull(), qty).otherwise(old + qty)
    return scanned.select(
        "request_id",
        *STOCK_KEY,
        old.cast("int").alias("old_qty"),
        new.cast("int").alias("new_qty"),
        F.lit(True).alias("success"),
    )


def restock_upsert_stocks(requests: DataFrame, stocks: DataFrame) -> DataFrame:
    """Stocks after all restock requests, with a row inserted for every newly named pair.

    A pair ends at the sum of the amounts after its last NULL amount (NULL when that NULL
    amount was its last request), plus the stored quantity when no amount was NULL. Two
    aggregations decide every pair; the per-pair summary joined back to the requests has
    one row per pair, so a much-requested pair does not make the join skewed.
    """
    rid, qty = F.col("request_id"), F.col("restock_qty")
    per_pair = requests.groupBy(*STOCK_KEY).agg(
        F.max(F.when(qty.isNull(), rid)).alias("_last_null"), F.max(rid).alias("_last_id")
    )
    tail = (
        requests.join(per_pair, STOCK_KEY)
        .filter(F.col("_last_null").isNull() | (rid > F.col("_last_null")))
        .groupBy(*STOCK_KEY)
        .agg(F.sum(qty).alias("_tail"))
    )
    final = per_pair.join(tail, STOCK_KEY, "left")
    q = F.col("quantity")
    quantity = (
        F.when(F.col("_last_id").isNull(), q)
        .when(F.col("_last_null") == F.col("_last_id"), F.lit(None))
        .when(F.col("_last_null").isNull() & q.isNotNull(), q + F.col("_tail"))
        .otherwise(F.col("_tail"))
    )
    return stocks.join(final, STOCK_KEY, "full").select(*STOCK_KEY, quantity.cast("int").alias("quantity"))


def subtract_quantities(stocks: DataFrame, taken: DataFrame) -> DataFrame:
    """Stocks minus per-(store, product) taken quantities. ``taken`` has one row per pair with
    ``taken`` (sum of quantities) and ``taken_nulls`` (how many of them were NULL); a NULL
    among them makes the stock NULL. No floor at zero; pairs without a row are ignored."""
    q = F.col("quantity")
    new_q = (
        F.when(F.col("taken_nulls").isNull(), q)
        .when(F.col("taken_nulls") > 0, F.lit(None))
        .otherwise(q - F.col("taken"))
    )
    return stocks.join(taken, STOCK_KEY, "left").select(*STOCK_KEY, new_q.cast("int").alias("quantity"))


def summed_quantities(lines: DataFrame) -> DataFrame:
    """Per (store, product): sum of quantities and number of NULL quantities."""
    return lines.groupBy(*STOCK_KEY).agg(
        F.sum("quantity").alias("taken"),
        F.count(F.when(F.col("quantity").isNull(), 1)).alias("taken_nulls"),
    )


def reduce_stock_for_items(order_items: DataFrame, store_orders: DataFrame, stocks: DataFrame) -> DataFrame:
    """Stocks minus every order line's quantity, at its order's store.

    Lines of unknown orders are ignored; all lines on a pair are summed, which equals
    applying them one at a time.
    """
    lines = with_orders(order_items, store_orders, "store_id").select("store_id", "product_id", "quantity")
    return subtract_quantities(stocks, summed_quantities(lines))
