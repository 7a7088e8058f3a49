"""Business rules as Column expressions.

Every rule is an ordered list of conditions where the first match wins, and anything that
matches none (NULL included) falls to the last branch. Bands are written with explicit
inclusive bounds rather than contiguous cut points: the gaps between them (a price of 800.50,
a total of 99.50, sales of 4999.50, spend of 2999.50) are deliberate and fall to the last
branch. All thresholds are keyword arguments defaulting to the shop's published values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.money import money

# Known order states, in their canonical spelling.
ORDER_STATUSES = ("Completed", "Pending", "Processing", "Rejected")


def _c(value: str | Column) -> Column:
    return F.col(value) if isinstance(value, str) else value


def price_category(price: str | Column = "list_price") -> Column:
    """Budget below 300; Mid-Range 300 to 800; Premium 801 to 2000; otherwise Luxury."""
    p = _c(price)
    return (
        F.when(p < 300, "Budget")
        .when(p.between(300, 800), "Mid-Range")
        .when(p.between(801, 2000), "Premium")
        .otherwise("Luxury")
    )


def spend_status(total: str | Column = "total_spent") -> Column:
    """VIP above 5000, otherwise Regular (NULL and exactly 5000.00 included)."""
    return F.when(_c(total) > 5000, "VIP").otherwise("Regular")


def tier_from_orders(spend: str | Column = "total_spent") -> Column:
    """Loyalty tier of an order-based spend: above 5000 Platinum; 3000 to 5000 Gold;
    1000 to 2999 Silver; otherwise Bronze."""
    s = _c(spend)
    return (
        F.when(s > 5000, "Platinum")
        .when(s.between(3000, 5000), "Gold")
        .when(s.between(1000, 2999), "Silver")
        .otherwise("Bronze")
    )


def tier_from_stored_total(total: str | Column = "total_spent") -> Column:
    """Loyalty tier of the stored running total: 10000 and up Platinum; 5000 Gold;
    1000 Silver; otherwise, NULL included, Bronze."""
    t = _c(total)
    return (
        F.when(t >= 10000, "Platinum")
        .when(t >= 5000, "Gold")
        .when(t >= 1000, "Silver")
        .otherwise("Bronze")
    )


def stock_status(quantity: str | Column = "quantity") -> Column:
    """Well stocked above 20; moderate from 10 to 20; otherwise low (NULL and missing too)."""
    q = _c(quantity)
    return (
        F.when(q > 20, "Well stocked")
        .when(q.between(10, 20), "Moderate stock")
        .otherwise("Low stock - reorder needed")
    )


def shipping_cost(total: str | Column = "order_total") -> Column:
    """Free above 100; 5.99 from 50 to 99; otherwise 12.99 (99.50, 100.00 and NULL too)."""
    t = _c(total)
    return (
        F.when(t > 100, money("0.00"))
        .when(t.between(50, 99), money("5.99"))
        .otherwise(money("12.99"))
        .cast("decimal(10,2)")
    )


def bulk_discount_pct(quantity: str | Column = "quantity") -> Column:
    """Discount percent of a line: 0 for 1-2 units, 5 for 3-5, 10 for 6-9, otherwise 15
    (10 and more, zero, negative and NULL quantities)."""
    q = _c(quantity)
    return (
        F.when(q.between(1, 2), 0)
        .when(q.between(3, 5), 5)
        .when(q.between(6, 9), 10)
        .otherwise(15)
        .cast("int")
    )


def flat_bonus_rate(sales: str | Column = "total_sales") -> Column:
    """Rate applied to a period's whole sales: 0.10 from 5000; 0.05 from 3000 to 4999;
    otherwise 0.02 (4999.50 and NULL included)."""
    s = _c(sales)
    return (
        F.when(s >= 5000, money("0.10"))
        .when(s.between(3000, 4999), money("0.05"))
        .otherwise(money("0.02"))
        .cast("decimal(3,2)")
    )


def tiered_bonus_rate(sales: str | Column = "total_sales") -> Column:
    """Quarter bonus rate: 0.10 from 10000; 0.05 from 5000; otherwise 0.02."""
    s = _c(sales)
    return (
        F.when(s >= 10000, money("0.10"))
        .when(s >= 5000, money("0.05"))
        .otherwise(money("0.02"))
        .cast("decimal(3,2)")
    )


def reorder_action(quantity: str | Column = "quantity", category: str | Column = "category_id") -> Column:
    """Reorder 20 below 5 units in category 1; Reorder 10 below 5 in category 2;
    Reorder 5 from 5 to 10 units; otherwise Sufficient Stock."""
    q, c = _c(quantity), _c(category)
    return (
        F.when((q < 5) & (c == 1), "Reorder 20")
        .when((q < 5) & (c == 2), "Reorder 10")
        .when(q.between(5, 10), "Reorder 5")
        .otherwise("Sufficient Stock")
    )


def replenish_increment(current: str | Column) -> Column:
    """Units the replenishment run adds: 50 below 10; 20 from 10 to 49; otherwise 0
    (NULL too)."""
    q = _c(current)
    return F.when(q < 10, 50).when(q < 50, 20).otherwise(0)


def topped_up(quantity: str | Column = "quantity", floor: int = 5, step: int = 10) -> Column:
    """A quantity below ``floor`` after adding ``step`` as often as needed to reach it.

    Equals repeatedly adding ``step`` to low rows a few at a time: each row's final value
    does not depend on which rows were picked first.
    """
    q = _c(quantity)
    steps = F.ceil((F.lit(floor) - q) / F.lit(step))
    return F.when(q < floor, q + steps * step).otherwise(q).cast("int")


def trimmed(text: str | Column) -> Column:
    """Text without leading or trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_c(text), r"^\s+|\s+$", "")


def email_key(email: str | Column = "email") -> Column:
    """Lookup key of an e-mail address: surrounding white space removed, lower-cased."""
    return F.lower(trimmed(email))


def normalized_status(status: str | Column = "order_status", *, keep_unknown_as_stored: bool = True) -> Column:
    """An order status in its canonical spelling when it names a known state, ignoring case
    and surrounding blanks. Other values are kept as stored (or trimmed); NULL stays NULL."""
    raw = _c(status)
    clean = trimmed(raw)
    expr = None
    for name in ORDER_STATUSES:
        cond = F.lower(clean) == name.lower()
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise(raw if keep_unknown_as_stored else clean)
