"""One ledger of stock movements: restocks and customer orders applied in the order they were requested.

A movement's stock before it depends on every earlier movement of the same store and product. It is
computed from running sums, in pieces by the hour, so a best seller is not one task's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions import messages
from tillbook.operators.ids import assign_sequential_ids
from tillbook.operators.lineage import checkpointed
from tillbook.operators.scan import keyed_scan
from tillbook.plans.inventory import STOCK_KEY
from tillbook.plans.ordering import judged_requests
from tillbook.sources.schemas import ORDER_ITEMS, STORE_ORDERS

RESTOCK, ORDER = "restock", "order"
LEDGER_COLUMNS = ["movement", "request_id", "store_id", "product_id", "requested_at", "quantity_before", "quantity_after"]


def stock_movements(movements: DataFrame, stocks: DataFrame) -> DataFrame:
    """``movements`` (movement, request_id, store, product, requested_at, change) with the stock before
    and after each.

    They apply by requested_at, restocks first, then by request_id. ``change`` is what a movement adds,
    negative for orders. A NULL change makes the stock NULL. While it is NULL or has no row, orders
    leave it so, and the first restock starts it anew with its own amount.
    """
    hour = F.date_trunc("hour", "requested_at")
    is_restock = F.col("movement") == RESTOCK
    scanned = keyed_scan(
        movements.withColumn("_after_restocks", (~is_restock).cast("int")),
        STOCK_KEY,
        ["requested_at", "_after_restocks", "request_id"],
        hour,
        sums={"_nulls": F.col("change").isNull().cast("int"), "_moved": F.col("change")},
    ).withColumn("_hour", hour)
    # Where the stock is NULL after the n-th NULL change, or from the start, it starts anew with this restock.
    position = F.struct("requested_at", "_after_restocks", "request_id")
    starts = scanned.filter(is_restock & F.col("change").isNotNull()).groupBy(*STOCK_KEY, "_nulls").agg(
        F.min(F.struct(position.alias("position"), F.col("_moved").alias("moved"))).alias("_start")
    )
    # Spread a hot product over its hours before its movements meet their start.
    starts = scanned.select(*STOCK_KEY, "_nulls", "_hour").distinct().join(starts, [*STOCK_KEY, "_nulls"])
    stored = scanned.select(*STOCK_KEY, "_hour").distinct().join(stocks.select(*STOCK_KEY, F.col("quantity").alias("_stored")), STOCK_KEY)
    known = scanned.join(starts, [*STOCK_KEY, "_nulls", "_hour"], "left").join(stored, [*STOCK_KEY, "_hour"], "left")
    before = F.when((F.col("_nulls") == 0) & F.col("_stored").isNotNull(), F.col("_stored") + F.col("_moved")).when(
        position > F.col("_start.position"), F.col("_moved") - F.col("_start.moved")
    )
    after = F.when(before.isNull() & is_restock, F.col("change")).otherwise(before + F.col("change"))
    return known.withColumns({"quantity_before": before.cast("bigint"), "quantity_after": after.cast("bigint")}).select(*movements.columns, *LEDGER_COLUMNS[-2:])


def closing_stocks(ledger: DataFrame, stocks: DataFrame) -> DataFrame:
    """The stocks after the last movement of each store and product. Restocks add missing rows, orders do not."""
    last = ledger.groupBy(*STOCK_KEY).agg(
        F.max_by(F.struct("quantity_after"), F.struct("requested_at", F.col("movement") == ORDER, "request_id")).alias("_last"),
        F.bool_or(F.col("movement") == RESTOCK).alias("_restocked"),
    )
    joined = stocks.withColumn("_had_row", F.lit(True)).join(last, STOCK_KEY, "full").filter(F.col("_had_row") | F.col("_restocked"))
    quantity = F.when(F.col("_last").isNull(), F.col("quantity")).otherwise(F.col("_last.quantity_after"))
    return joined.select(*STOCK_KEY, quantity.cast("int").alias("quantity"))


def apply_requests(
    restocks: DataFrame, order_requests: DataFrame, customers: DataFrame, products: DataFrame, stocks: DataFrame, store_orders: DataFrame, order_items: DataFrame
) -> dict[str, DataFrame]:
    """Apply restock and order requests to one stocks table, in the order they were requested.

    Order requests that name an unknown customer or product are left out. Each other one becomes an
    order with one line at list price, dated when it was requested, with the next free order id. An id
    is taken if an order has it, or a line whose order is missing.
    Returns ``ledger``, the next ``stocks``, and the added ``store_orders`` and ``order_items``;
    publish them together.
    """
    placed = judged_requests(order_requests, customers, products).filter(F.col("status") == messages.ORDER_PLACED)
    columns = ["request_id", "store_id", "product_id", "requested_at"]
    movements = restocks.select(F.lit(RESTOCK).alias("movement"), *columns, F.col("restock_qty").cast("bigint").alias("change")).unionByName(
        placed.select(F.lit(ORDER).alias("movement"), *columns, (-F.col("quantity").cast("bigint")).alias("change"))
    )
    ledger = checkpointed(stock_movements(movements, stocks))
    first_id = store_orders.select("order_id").union(order_items.select("order_id")).agg(F.max("order_id")).first()[0] or 0
    numbered = checkpointed(assign_sequential_ids(placed, "request_id", "order_id", first_id))
    own = {
        "order_date": F.to_date("requested_at"),
        "created_at": F.col("requested_at"),
        "staff_id": F.lit(None).cast("bigint"),
        "order_status": F.lit(None).cast("string"),
    }
    return {
        "ledger": ledger.select(*LEDGER_COLUMNS),
        "stocks": closing_stocks(ledger, stocks),
        "store_orders": numbered.select(*[own.get(f.name, F.col(f.name)).alias(f.name) for f in STORE_ORDERS.fields]),
        "order_items": numbered.select(*[f.name for f in ORDER_ITEMS.fields]),
    }
