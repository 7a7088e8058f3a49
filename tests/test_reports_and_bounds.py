"""Approximate reports against exact counts, order placement invariants, layouts and rule
boundaries from small frames built here."""

import decimal
import tempfile

import pytest
from pyspark.sql import functions as F

from tillbook.functions import rules
from tillbook.plans import catalog, layouts, sketches
from tillbook.plans.sales import customer_yearly_summary, order_values
from tillbook.sources.tables import RetailTables, distinct_orders, order_line_totals


@pytest.fixture(scope="module")
def t(spark, sf_small):
    return RetailTables(spark, sf_small)


def test_approx_buyers_within_bounds(t):
    got = {r.product_id: r.approx_buyers for r in sketches.approx_buyers_per_product(t.order_items, t.store_orders).collect()}
    buyers = distinct_orders(t.store_orders, "customer_id").filter(F.col("customer_id").isNotNull())
    exact = {
        r.product_id: r.n
        for r in t.order_items.join(buyers, "order_id").groupBy("product_id").agg(F.count_distinct("customer_id").alias("n")).collect()
    }
    assert got.keys() == exact.keys()
    for product, n in exact.items():
        assert got[product] == n if n < 100 else abs(got[product] - n) <= 0.05 * n


def test_approx_store_month_customers_within_bounds(t):
    got = {(r.store_id, r.month): r.approx_customers for r in sketches.approx_store_month_customers(t.store_orders).collect()}
    exact = {
        (r.store_id, r.month): r.n
        for r in t.store_orders.filter(F.col("customer_id").isNotNull())
        .groupBy("store_id", F.trunc("order_date", "month").alias("month"))
        .agg(F.count_distinct("customer_id").alias("n"))
        .collect()
    }
    assert got.keys() == exact.keys()
    for key, n in exact.items():
        assert got[key] == n if n < 100 else abs(got[key] - n) <= 0.05 * n


def test_order_total_quantiles_rank_bound(t):
    totals = sorted(
        r.v
        for r in distinct_orders(t.store_orders).join(order_line_totals(t.order_items), "order_id")
        .filter(F.col("order_value").isNotNull())
        .select(F.col("order_value").alias("v"))
        .collect()
    )
    n = len(totals)
    rows = sketches.order_total_quantiles(t.store_orders, t.order_items).collect()
    assert [r.quantile for r in rows] == [0.5, 0.9, 0.99]
    for r in rows:
        ranks = [i + 1 for i, v in enumerate(totals) if v == r.order_total]
        assert any(abs(k - r.quantile * n) <= 0.01 * n for k in ranks)


def test_heavy_hitters_bounds(t):
    n = t.order_items.count()
    exact = {r.product_id: r["count"] for r in t.order_items.groupBy("product_id").count().collect()}
    got = {r.product_id: r.approx_lines for r in sketches.heavy_hitter_products(t.order_items).collect()}
    assert {p for p, c in exact.items() if c > 0.01 * n} <= got.keys()
    assert all(exact[p] >= 0.005 * n and abs(got[p] - exact[p]) <= 0.001 * n for p in got)


def test_layout_lookups_equal_source_filters(spark, t):
    folder = tempfile.mkdtemp(prefix="tillbook-layout-")
    layouts.write_customers_by_email(t.customers, f"{folder}/email", rows_per_file=500)
    shared = (
        t.customers.filter(F.col("email").isNotNull())
        .groupBy(rules.email_key("email").alias("k")).count().filter("count > 1").first()
    )
    probe = "  " + shared.k.upper() + "\t"
    found = layouts.customers_by_email(spark, f"{folder}/email", probe)
    source = t.customers.filter(rules.email_key("email") == shared.k)
    assert sorted(r.customer_id for r in found.collect()) == sorted(r.customer_id for r in source.collect())
    assert "PushedFilters: [IsNotNull(email_key), EqualTo(email_key" in found._jdf.queryExecution().executedPlan().toString()

    layouts.write_products_by_category_brand(t.products, f"{folder}/products")
    by_cat = layouts.products_by_category_brand(spark, f"{folder}/products", 2, 5)
    assert sorted(by_cat.collect()) == sorted(t.products.filter("category_id = 2 AND brand_id = 5").collect())
    assert "PartitionFilters: [isnotnull(category_id" in by_cat._jdf.queryExecution().executedPlan().toString()


def test_rule_boundaries(spark):
    d = decimal.Decimal
    prices = spark.createDataFrame([(d(x),) for x in ["299.99", "300", "800", "800.50", "801", "2000", "2000.01"]] + [(None,)], "p decimal(10,2)")
    assert [r[0] for r in prices.select(rules.price_category("p")).collect()] == [
        "Budget", "Mid-Range", "Mid-Range", "Luxury", "Premium", "Premium", "Luxury", "Luxury"
    ]
    totals = spark.createDataFrame([(d(x),) for x in ["49.99", "50", "99", "99.50", "100.00", "100.01"]] + [(None,)], "t decimal(18,2)")
    assert [str(r[0]) for r in totals.select(rules.shipping_cost("t")).collect()] == [
        "12.99", "5.99", "5.99", "12.99", "12.99", "0.00", "12.99"
    ]
    qty = spark.createDataFrame([(x,) for x in [1, 2, 3, 5, 6, 9, 10, 0, -1, None]], "q int")
    assert [r[0] for r in qty.select(rules.bulk_discount_pct("q")).collect()] == [0, 0, 5, 5, 10, 10, 15, 15, 15, 15]
    spend = spark.createDataFrame([(d(x),) for x in ["999.99", "1000", "2999", "2999.50", "3000", "5000", "5000.01"]], "s decimal(18,2)")
    assert [r[0] for r in spend.select(rules.tier_from_orders("s")).collect()] == [
        "Bronze", "Silver", "Silver", "Bronze", "Gold", "Gold", "Platinum"
    ]
    sales = spark.createDataFrame([(d(x),) for x in ["2999.99", "3000", "4999", "4999.50", "5000"]] + [(None,)], "s decimal(18,2)")
    assert [str(r[0]) for r in sales.select(rules.flat_bonus_rate("s")).collect()] == ["0.02", "0.05", "0.05", "0.02", "0.10", "0.02"]
    stock = spark.createDataFrame([(x,) for x in [-10, -6, -5, 4, 5, None]], "q int")
    assert [r[0] for r in stock.select(rules.topped_up("q")).collect()] == [10, 14, 5, 14, 5, None]


def test_line_mean_averages_lines_not_orders(spark):
    orders = spark.createDataFrame([(1, 7, 1, None, None, None, None), (2, 7, 1, None, None, None, None)],
                                   "order_id bigint, customer_id bigint, store_id bigint, staff_id bigint, order_date date, order_status string, created_at timestamp_ntz")
    orders = orders.withColumn("order_date", F.lit("2020-05-01").cast("date"))
    lines = spark.createDataFrame([(1, 1, 1, decimal.Decimal("10")), (1, 2, 1, decimal.Decimal("20")), (2, 3, 1, decimal.Decimal("60"))],
                                  "order_id bigint, product_id bigint, quantity int, unit_price decimal(10,2)")
    row = customer_yearly_summary(orders, lines).first()
    assert (row.total_orders, str(row.total_spent), str(row.avg_order_value)) == (2, "90.00", "30.00")
    assert order_values(orders, lines).count() == 2


def test_search_rejects_unknown_sort_column(t):
    # A made-up injection attempt: the sort column must be a products column, nothing else.
    with pytest.raises(ValueError):
        catalog.product_search(t.products, sort=[("price; DROP TABLE products", "asc")])
