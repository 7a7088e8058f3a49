"""Sales reports: customer spend and tiers, order histories and invoices, staff sales and bonuses.

Shared shape: order lines are first combined per order_id (map-side partial aggregation), then
joined to the de-duplicated orders. Both sides are hash-partitioned on order_id, so the join
needs no extra exchange, and hot customers or products never reach a join un-aggregated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions import messages, rules
from tillbook.functions.money import as_bonus, as_total, line_value, mean_to_cents, money
from tillbook.operators.scan import keyed_scan
from tillbook.sources.tables import distinct_orders, order_line_totals, with_orders


def orders_with_lines(store_orders: DataFrame, order_items: DataFrame, *columns: str) -> DataFrame:
    """Distinct orders that have at least one line, with order_value, line_count and units."""
    return distinct_orders(store_orders, *columns).join(order_line_totals(order_items), "order_id")


def customer_spend(store_orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Per customer_id: sum of non-NULL line values of its orders (NULL if none)."""
    return (
        orders_with_lines(store_orders.filter(F.col("customer_id").isNotNull()), order_items, "customer_id")
        .groupBy("customer_id")
        .agg(F.sum("order_value").alias("spend"))
    )


def customer_order_counts(store_orders: DataFrame) -> DataFrame:
    return (
        distinct_orders(store_orders.filter(F.col("customer_id").isNotNull()), "customer_id")
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("order_count"))
    )


def customer_spend_status(customers: DataFrame, store_orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Every customer's total line value, VIP above 5000 and Regular otherwise, with a message."""
    spend = customer_spend(store_orders, order_items)
    return (
        customers.select("customer_id")
        .join(spend, "customer_id", "left")
        .select(
            "customer_id",
            as_total(F.col("spend")).alias("total_spent"),
            rules.spend_status("spend").alias("status"),
        )
        .withColumn(
            "message",
            F.format_string(messages.CUSTOMER_STATUS_MESSAGE.format(customer_id="%s", status="%s"), F.col("customer_id").cast("string"), F.col("status")),
        )
    )


def staff_year_sales(store_orders: DataFrame, order_items: DataFrame, year: int | None = None) -> DataFrame:
    """Per staff id and calendar year with at least one line: total line value and a message.

    With ``year``, only that year; it is applied as an order-date range, which reaches the
    Parquet scan, where a test on ``year(order_date)`` would not.
    """
    orders = store_orders.filter(F.col("staff_id").isNotNull())
    if year is not None:
        orders = orders.filter(F.col("order_date").between(F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year, 12, 31))))
    sold = orders_with_lines(orders, order_items, "staff_id", "order_date")
    return (
        sold.groupBy("staff_id", F.year("order_date").alias("year"))
        .agg(as_total(F.sum("order_value")).alias("total_sales"))
        .withColumn(
            "message",
            F.when(
                F.col("total_sales").isNotNull(),
                F.format_string(
                    messages.STAFF_SALES_MESSAGE.format(staff_id="%s", year="%s", total="%s"),
                    F.col("staff_id").cast("string"),
                    F.col("year").cast("string"),
                    F.col("total_sales").cast("string"),
                ),
            ),
        )
    )


def customer_order_count(lookups: DataFrame, customers: DataFrame, store_orders: DataFrame) -> DataFrame:
    """For each distinct customer_id in ``lookups``: does the customer exist, and its order count."""
    asked = lookups.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()
    known = customers.select("customer_id", F.lit(True).alias("customer_exists"))
    exists = F.coalesce(F.col("customer_exists"), F.lit(False))
    return (
        asked.join(known, "customer_id", "left")
        .join(customer_order_counts(store_orders), "customer_id", "left")
        .select(
            "customer_id",
            exists.alias("customer_exists"),
            F.when(exists, F.coalesce(F.col("order_count"), F.lit(0))).cast("bigint").alias("order_count"),
            F.when(~exists, F.lit(messages.CUSTOMER_UNKNOWN)).alias("message"),
        )
    )


def order_shipping_cost(order_items: DataFrame) -> DataFrame:
    """Per order_id named by any line: the order total and the shipping fee it pays."""
    return (
        order_items.groupBy("order_id")
        .agg(as_total(F.sum(line_value())).alias("order_total"))
        .withColumn("shipping_cost", rules.shipping_cost("order_total"))
    )


def line_bulk_discount(order_items: DataFrame) -> DataFrame:
    """Every order line with its bulk discount percent."""
    return order_items.select(
        "order_id", "product_id", "quantity", "unit_price", rules.bulk_discount_pct("quantity").alias("discount_pct")
    )


def customer_yearly_summary(store_orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Per customer and order year: orders with lines, total spend and mean *line* value.

    The mean averages lines, not orders (lines of 10 and 20 in one order and 60 in another
    average 30.00), rounded to cents half away from zero.
    """
    sold = orders_with_lines(
        store_orders.filter(F.col("customer_id").isNotNull()), order_items, "customer_id", "order_date"
    )
    return (
        sold.groupBy("customer_id", F.year("order_date").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.sum("order_value").alias("spent"),
            F.sum("valued_lines").alias("valued_lines"),
        )
        .select(
            "customer_id",
            "year",
            "total_orders",
            as_total(F.col("spent")).alias("total_spent"),
            mean_to_cents("spent", "valued_lines").alias("avg_order_value"),
        )
    )


def declining_customers(store_orders: DataFrame, order_items: DataFrame, year: int) -> DataFrame:
    """Customers who spent less in ``year`` than the year before, also those who stopped buying."""
    two_years = F.col("order_date").between(dt.date(year - 1, 1, 1), dt.date(year, 12, 31))
    recent = store_orders.filter(two_years & F.col("customer_id").isNotNull())
    spent = lambda y: as_total(F.coalesce(F.sum(F.when(F.year("order_date") == y, F.col("order_value"))), F.lit(0)))
    return (
        orders_with_lines(recent, order_items, "customer_id", "order_date")
        .groupBy("customer_id")
        .agg(spent(year - 1).alias("previous_spent"), spent(year).alias("current_spent"))
        .filter("current_spent < previous_spent")
        .withColumn("decline", as_total(F.col("previous_spent") - F.col("current_spent")))
    )


def order_history(
    store_orders: DataFrame,
    order_items: DataFrame,
    start_date: dt.date | None = None,
    end_date: dt.date | None = None,
    *,
    newest_first: bool = False,
) -> DataFrame:
    """Every customer's orders that have lines within optional inclusive dates, with totals.

    Sorted by customer_id, then order_date (oldest first, or newest first), then order_id.
    A bound left as None does not filter.
    """
    orders = store_orders.filter(F.col("customer_id").isNotNull())
    if start_date is not None:
        orders = orders.filter(F.col("order_date") >= F.lit(start_date))
    if end_date is not None:
        orders = orders.filter(F.col("order_date") <= F.lit(end_date))
    date_order = F.col("order_date").desc() if newest_first else F.col("order_date").asc()
    return (
        orders_with_lines(orders, order_items, "customer_id", "order_date")
        .select("customer_id", "order_id", "order_date", as_total(F.col("order_value")).alias("order_total"))
        .orderBy(F.col("customer_id").asc(), date_order, F.col("order_id").asc())
    )


def period_sales_by_staff(
    store_orders: DataFrame, order_items: DataFrame, start: dt.date, end: dt.date, *, known_staff_only: bool
) -> DataFrame:
    """Per staff_id: sum of line values of orders dated within [start, end]."""
    orders = store_orders.filter(F.col("order_date").between(F.lit(start), F.lit(end)))
    if known_staff_only:
        orders = orders.filter(F.col("staff_id").isNotNull())
    return (
        orders_with_lines(orders, order_items, "staff_id")
        .groupBy("staff_id")
        .agg(as_total(F.sum("order_value")).alias("total_sales"))
    )


def staff_bonus_period(
    store_orders: DataFrame,
    order_items: DataFrame,
    period_start: dt.date = dt.date(2025, 10, 1),
    period_end: dt.date = dt.date(2025, 12, 31),
) -> DataFrame:
    """Sales per staff id (a NULL staff id is its own row) over an inclusive period, with the
    flat rate applied to the whole total, unrounded."""
    sales = period_sales_by_staff(store_orders, order_items, period_start, period_end, known_staff_only=False)
    rate = rules.flat_bonus_rate("total_sales")
    return sales.select("staff_id", "total_sales", rate.alias("bonus_rate"), as_bonus(F.col("total_sales") * rate).alias("bonus_amount"))


def quarter_bounds(as_of: dt.date) -> tuple[dt.date, dt.date]:
    """First and last day of the calendar quarter holding ``as_of``."""
    first_month = 3 * ((as_of.month - 1) // 3) + 1
    start = dt.date(as_of.year, first_month, 1)
    next_start = dt.date(as_of.year + (first_month + 3 > 12), (first_month + 2) % 12 + 1, 1)
    return start, next_start - dt.timedelta(days=1)


def staff_quarter_sales(staff: DataFrame, store_orders: DataFrame, order_items: DataFrame, as_of: dt.date) -> DataFrame:
    start, end = quarter_bounds(as_of)
    sales = period_sales_by_staff(store_orders, order_items, start, end, known_staff_only=True)
    return staff.select("staff_id", "staff_name").join(sales, "staff_id", "left")


def staff_bonus_quarter(
    staff: DataFrame, store_orders: DataFrame, order_items: DataFrame, as_of: dt.date = dt.date(2025, 11, 15)
) -> DataFrame:
    """Every staff member's sales in the quarter of ``as_of`` with the tiered bonus (NULL when
    there are no sales). Orders of unknown or missing staff appear nowhere."""
    quarter = staff_quarter_sales(staff, store_orders, order_items, as_of)
    bonus = as_bonus(F.col("total_sales") * rules.tiered_bonus_rate("total_sales"))
    return quarter.select("staff_id", "staff_name", "total_sales", bonus.alias("bonus"))


def bonus_rule_comparison(
    staff: DataFrame, store_orders: DataFrame, order_items: DataFrame, as_of: dt.date = dt.date(2025, 11, 15)
) -> DataFrame:
    """The quarter's sales per staff member with the flat and the tiered bonus side by side."""
    quarter = staff_quarter_sales(staff, store_orders, order_items, as_of)
    sales = F.col("total_sales")
    return quarter.select(
        "staff_id",
        "total_sales",
        as_bonus(sales * rules.flat_bonus_rate(sales)).alias("bonus_flat"),
        as_bonus(sales * rules.tiered_bonus_rate(sales)).alias("bonus_tiered"),
    )


def loyalty_tier_from_orders(customers: DataFrame, store_orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Lifetime order spend of every customer (0.00 if none) and its order-based tier."""
    spend = customer_spend(store_orders, order_items)
    total = as_total(F.coalesce(F.col("spend"), money("0.00")))
    return (
        customers.select("customer_id")
        .join(spend, "customer_id", "left")
        .select("customer_id", total.alias("total_spent"))
        .withColumn("loyalty_tier", rules.tier_from_orders("total_spent"))
    )


def customer_order_stats(store_orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Per customer_id: distinct orders (with or without lines) and their line spend (NULL if
    none), from one pass over the de-duplicated orders."""
    orders = distinct_orders(store_orders.filter(F.col("customer_id").isNotNull()), "customer_id")
    values = order_line_totals(order_items).select("order_id", "order_value")
    return (
        orders.join(values, "order_id", "left")
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("order_count"), F.sum("order_value").alias("spend"))
    )


def customer_profile(customers: DataFrame, store_orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Per customer: order count, order spend, spend status, order tier and stored-total tier."""
    stats = customer_order_stats(store_orders, order_items)
    total = as_total(F.coalesce(F.col("spend"), money("0.00")))
    return (
        customers.select("customer_id", "total_spent")
        .join(stats, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce(F.col("order_count"), F.lit(0)).cast("bigint").alias("order_count"),
            total.alias("spend"),
            rules.spend_status(total).alias("spend_status"),
            rules.tier_from_orders(total).alias("order_tier"),
            rules.tier_from_stored_total("total_spent").alias("stored_tier"),
        )
    )


def refresh_customer_spend(customers: DataFrame, store_orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Next customers snapshot: stored total_spent recomputed from order lines (NULL when none)
    and the stored tier reassigned from it. Idempotent."""
    spend = customer_spend(store_orders, order_items)
    total = as_total(F.col("spend"))
    return (
        customers.join(spend, "customer_id", "left")
        .select(
            "customer_id",
            "full_name",
            "email",
            "city",
            "created_at",
            total.alias("total_spent"),
            rules.tier_from_stored_total(total).alias("loyalty_tier"),
        )
    )


def assign_loyalty_tier(customers: DataFrame) -> DataFrame:
    """Next customers snapshot with loyalty_tier rewritten from the stored total_spent."""
    return customers.withColumn("loyalty_tier", rules.tier_from_stored_total("total_spent"))


def order_invoice(store_orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Per order with lines: subtotal, bulk discount (exact), shipping fee and amount due."""
    value = line_value()
    per_order = order_items.groupBy("order_id").agg(
        F.sum(value).alias("subtotal_raw"),
        F.sum(value * rules.bulk_discount_pct("quantity") * money("0.01")).alias("discount_raw"),
    )
    subtotal = as_total(F.col("subtotal_raw"))
    shipping = rules.shipping_cost(subtotal)
    return (
        distinct_orders(store_orders)
        .join(per_order, "order_id")
        .select(
            "order_id",
            subtotal.alias("subtotal"),
            as_bonus(F.col("discount_raw")).alias("discount"),
            shipping.alias("shipping_cost"),
            as_bonus(subtotal - F.col("discount_raw") + shipping).alias("amount_due"),
        )
    )


def store_month_sales(store_orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Per store and calendar month: orders with lines, units and line revenue."""
    sold = orders_with_lines(store_orders, order_items, "store_id", "order_date")
    return sold.groupBy("store_id", F.trunc("order_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("units").cast("bigint").alias("units"),
        as_total(F.sum("order_value")).alias("revenue"),
    )


def category_year_sales(store_orders: DataFrame, order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Line revenue and units per product category (NULL is a group) and order year.

    Lines are reduced to (product, year) before the product join, so a best-selling product
    reaches that join as a handful of rows instead of a tenth of all lines.
    """
    per_product = (
        with_orders(order_items, store_orders, "order_date")
        .groupBy("product_id", F.year("order_date").alias("year"))
        .agg(F.sum("quantity").alias("units"), F.sum(line_value()).alias("revenue"))
    )
    return (
        per_product.join(products.select("product_id", "category_id"), "product_id")
        .groupBy("category_id", "year")
        .agg(F.sum("units").cast("bigint").alias("units"), as_total(F.sum("revenue")).alias("revenue"))
    )


def product_revenue(order_items: DataFrame, store_orders: DataFrame) -> DataFrame:
    """Per product_id named by a line of a known order: units and revenue (NULL if none)."""
    return (
        with_orders(order_items, store_orders, how="left_semi")
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units"), F.sum(line_value()).alias("revenue"))
    )


def top_products_by_revenue(order_items: DataFrame, store_orders: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest all-time revenue; ties by product_id."""
    ranked = (
        product_revenue(order_items, store_orders)
        .filter(F.col("revenue").isNotNull())
        .orderBy(F.col("revenue").desc(), F.col("product_id").asc())
        .limit(k)
    )
    rank = F.row_number().over(Window.orderBy(F.col("revenue").desc(), F.col("product_id").asc()))
    return ranked.select(rank.cast("int").alias("rank"), "product_id", as_total(F.col("revenue")).alias("revenue"))


def top_staff_per_store(
    store_orders: DataFrame, order_items: DataFrame, year: int = 2025, k: int = 3
) -> DataFrame:
    """The ``k`` best-selling staff members of each store in ``year``; ties by staff_id."""
    orders = store_orders.filter(
        F.col("order_date").between(F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year, 12, 31)))
        & F.col("staff_id").isNotNull()
    )
    sales = (
        orders_with_lines(orders, order_items, "store_id", "staff_id")
        .groupBy("store_id", "staff_id")
        .agg(F.sum("order_value").alias("sales"))
        .filter(F.col("sales").isNotNull())
    )
    rank = F.row_number().over(Window.partitionBy("store_id").orderBy(F.col("sales").desc(), F.col("staff_id").asc()))
    return (
        sales.withColumn("rank", rank.cast("int"))
        .filter(F.col("rank") <= k)
        .select("store_id", "rank", "staff_id", as_total(F.col("sales")).alias("sales"))
    )


def order_values(store_orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Distinct orders with a customer, each with the sum of its non-NULL line values (0 if
    it has none)."""
    orders = distinct_orders(store_orders.filter(F.col("customer_id").isNotNull()), "customer_id", "order_date")
    totals = order_line_totals(order_items).select("order_id", "order_value")
    return orders.join(totals, "order_id", "left").withColumn(
        "order_value", F.coalesce(F.col("order_value"), money("0.00"))
    )


def tier_changes(valued: DataFrame) -> DataFrame:
    """Every change of a customer's order-based tier along ``valued`` orders, which carry in
    ``spent_earlier`` what the customer had spent before the first of them.

    Orders are taken in (order_date, order_id) order. The running sum is a keyed scan chunked by
    order date, so a customer with a large share of all orders is spread over many tasks.
    """
    scanned = keyed_scan(
        valued,
        ["customer_id"],
        ["order_date", "order_id"],
        F.col("order_date"),
        sums={"spent_before": F.col("order_value")},
    )
    before = F.col("spent_earlier") + F.col("spent_before")
    cumulative = as_total(before + F.col("order_value"))
    return (
        scanned.select(
            "customer_id",
            "order_id",
            "order_date",
            cumulative.alias("cumulative_spent"),
            rules.tier_from_orders(before).alias("previous_tier"),
            rules.tier_from_orders(cumulative).alias("new_tier"),
        )
        .filter(F.col("previous_tier") != F.col("new_tier"))
    )


def loyalty_tier_upgrades(customers: DataFrame, store_orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Every change of a customer's order-based tier as cumulative spend grows order by order.

    Before the first order the tier is Bronze. Downgrades from negative lines count too.
    """
    valued = order_values(store_orders, order_items).join(customers.select("customer_id"), "customer_id", "left_semi")
    return tier_changes(valued.withColumn("spent_earlier", money("0.00")))


def customer_total_drift(customers: DataFrame, store_orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Customers whose stored running total differs from the total of their order lines.

    The stored total_spent is maintained incrementally and can go stale; this lists every
    customer where it differs from the recomputed spend (NULL counts as differing from a
    value, and equal to NULL), with the difference recomputed minus stored (NULL when either
    side is NULL). Refreshing the stored totals clears the report.
    """
    spend = customer_spend(store_orders, order_items)
    recomputed = as_total(F.col("spend"))
    return (
        customers.select("customer_id", "total_spent")
        .join(spend, "customer_id", "left")
        .select(
            "customer_id",
            F.col("total_spent").alias("stored_total"),
            recomputed.alias("recomputed_total"),
            as_total(recomputed - F.col("total_spent")).alias("difference"),
        )
        .filter(~F.col("stored_total").eqNullSafe(F.col("recomputed_total")))
    )


def customer_retention(store_orders: DataFrame) -> DataFrame:
    """Of the customers who first ordered in a month, how many ordered in it and in each later month.

    Orders are reduced to one row per customer and month first, so a customer with very many orders
    weighs no more than the calendar has months.
    """
    month = F.trunc("order_date", "month").alias("month")
    active = store_orders.filter("customer_id IS NOT NULL").select("customer_id", month).distinct()
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    months = lambda c: F.year(c) * 12 + F.month(c)
    counts = (
        active.withColumn("cohort_month", cohort)
        .groupBy("cohort_month", (months("month") - months("cohort_month")).alias("months_after"))
        .agg(F.count("*").alias("active_customers"))
    )
    # Everyone is active in the month of their first order.
    size = F.max(F.when(F.col("months_after") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return counts.select("cohort_month", "months_after", size.alias("cohort_size"), "active_customers")
