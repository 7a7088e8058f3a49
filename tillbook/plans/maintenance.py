"""The nightly store maintenance run: one restartable batch over the day's feeds.

Stages, each reading the stocks the previous stage wrote:

1. ``restocks``: restock requests applied to existing stock rows, in request order;
2. ``orders``: order requests placed at list price (their stock is taken here);
3. ``decrement``: stock taken for the lines of orders that arrived (orders placed in stage 2 are
   not taken twice);
4. ``replenish``: the store-order replenishment run;
5. ``logs``: audit rows of the new orders and welcome log rows of the new customers.

A night starts from the stocks the last finished night left. It handles everything dated since the
first night that no earlier night has handled, so a night that was left out is caught up, and a row
that reaches its table after that day's run is handled by the next one: requests are told by their
outcomes, orders and customers by their log rows, not by their time. The first night handles its
own day alone. Log and order ids continue from those of earlier nights.

Every stage writes its outputs into a fresh attempt folder under the night's folder and then a
commit marker naming it. A rerun after a stop skips committed stages and continues from the last
committed stocks, so nothing is applied twice. The result lists each stage's outputs and row counts.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.snapshots import MARKER, committed_versions, exists, read_marker, write_marker
from tillbook.plans import inventory, ordering
from tillbook.sources.tables import RetailTables
from tillbook.streaming.logs import audit_rows, welcome_log_rows

SUMMARY_SCHEMA = "stage_no int, stage string, output string, rows bigint"


def _stage(
    spark: SparkSession, folder: str, build: Callable[[], dict[str, DataFrame]]
) -> dict[str, DataFrame]:
    """Run a stage once: write its outputs and commit, or read them if already committed.

    Each attempt writes into its own sub-folder; the commit marker names the attempt, so an
    attempt cut short is ignored and never has to be removed.
    """
    if not exists(spark, f"{folder}/{MARKER}"):
        attempt = f"{folder}/attempt-{uuid.uuid4().hex[:8]}"
        outputs = build()
        for name, df in outputs.items():
            df.write.mode("errorifexists").parquet(f"{attempt}/{name}")
        write_marker(spark, folder, text="\n".join([attempt, *outputs]))
    attempt, *names = read_marker(spark, folder).split("\n")
    return {name: spark.read.parquet(f"{attempt}/{name}") for name in names}


def _earlier(spark: SparkSession, folder: str, nights: list[str], stage: str, output: str) -> DataFrame | None:
    """One output of a stage, from all given nights together."""
    attempts = [read_marker(spark, f"{folder}/{night}/{stage}").split("\n")[0] for night in nights]
    return spark.read.parquet(*[f"{a}/{output}" for a in attempts]) if attempts else None


def _highest(earlier: DataFrame | None, column: str) -> int:
    return (earlier.agg(F.max(column)).first()[0] or 0) if earlier is not None else 0


def nightly_store_maintenance(
    spark: SparkSession, base_dir: str, folder: str, as_of: dt.date = dt.date(2025, 12, 31)
) -> DataFrame:
    """Run the night of ``as_of``, or finish it. ``folder`` holds all nights of one shop; nights
    run in order of their dates, and one before a finished night is refused."""
    t = RetailTables(spark, base_dir)
    tonight = f"night-{as_of.isoformat()}"
    finished = committed_versions(spark, folder)
    if any(night > tonight for night in finished) and tonight not in finished:
        raise ValueError(f"{finished[-1]} has run already; {tonight} can't run after it")
    nights = [night for night in finished if night < tonight]
    run_folder = f"{folder}/{tonight}"
    logged_at = dt.datetime.combine(as_of, dt.time(23, 59))
    first_day = dt.date.fromisoformat(nights[0].removeprefix("night-")) if nights else as_of

    def unhandled(table: DataFrame, time: str, key: str, stage: str, output: str) -> DataFrame:
        """Rows dated from the first night's day to today that ``output`` of earlier nights lacks."""
        due = table.filter(F.to_date(time).between(F.lit(first_day), F.lit(as_of)))
        handled = _earlier(spark, folder, nights, stage, output)
        return due if handled is None else due.join(handled.select(key), key, "left_anti").select(*table.columns)

    done: list[tuple[str, dict[str, DataFrame]]] = []

    def restock() -> dict[str, DataFrame]:
        requests = unhandled(t.restock_requests, "requested_at", "request_id", "1-restocks", "outcomes")
        stocks = _earlier(spark, folder, nights[-1:], "4-replenish", "stocks") if nights else t.stocks
        return {
            "outcomes": inventory.restock_existing(requests, stocks),
            "stocks": inventory.restock_existing_stocks(requests, stocks),
        }

    restocked = _stage(spark, f"{run_folder}/1-restocks", restock)
    done.append(("restocks", restocked))

    def place() -> dict[str, DataFrame]:
        placed_before = _earlier(spark, folder, nights, "2-orders", "new_orders")
        known = t.store_orders.select("order_id")
        known = known if placed_before is None else known.unionByName(placed_before.select("order_id"))
        requests = unhandled(t.order_requests, "requested_at", "request_id", "2-orders", "outcomes")
        result = ordering.place_orders(requests, t.customers, t.products, known, restocked["stocks"], as_of)
        return {k: result[k] for k in ("outcomes", "new_orders", "new_lines", "stocks")}

    placed = _stage(spark, f"{run_folder}/2-orders", place)
    done.append(("orders", placed))

    def arrive() -> dict[str, DataFrame]:
        orders = unhandled(t.store_orders, "created_at", "order_id", "5-logs", "order_audit")
        return {"orders": orders.select(*placed["new_orders"].columns).dropDuplicates(["order_id"])}

    # Written on their own, so that the orders taken from stock are also the ones that are logged.
    arrived = _stage(spark, f"{run_folder}/3-arrivals", arrive)["orders"]

    def decrement() -> dict[str, DataFrame]:
        lines = t.order_items.join(arrived.select("order_id"), "order_id", "left_semi")
        return {"stocks": inventory.reduce_stock_for_items(lines, arrived, placed["stocks"])}

    decremented = _stage(spark, f"{run_folder}/3-decrement", decrement)
    done.append(("decrement", decremented))

    replenished = _stage(
        spark, f"{run_folder}/4-replenish", lambda: {"stocks": inventory.auto_replenish(decremented["stocks"])}
    )
    done.append(("replenish", replenished))

    def write_logs() -> dict[str, DataFrame]:
        customers = unhandled(t.customers, "created_at", "customer_id", "5-logs", "customer_log")
        last_audit = _highest(_earlier(spark, folder, nights, "5-logs", "order_audit"), "audit_id")
        last_log = _highest(_earlier(spark, folder, nights, "5-logs", "customer_log"), "log_id")
        return {
            "order_audit": audit_rows(arrived.unionByName(placed["new_orders"]), last_audit, logged_at),
            "customer_log": welcome_log_rows(customers, last_log, logged_at),
        }

    logged = _stage(spark, f"{run_folder}/5-logs", write_logs)
    done.append(("logs", logged))
    if tonight not in finished:
        write_marker(spark, run_folder)

    rows = [
        (i + 1, stage, name, df.count())
        for i, (stage, outputs) in enumerate(done)
        for name, df in outputs.items()
    ]
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)
