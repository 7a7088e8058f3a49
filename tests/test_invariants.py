"""Invariants: idempotent jobs, no Python in any plan, options that select the other rule."""

import pytest

from tillbook.plans import catalog, inventory, jobs, sales
from tillbook.sources.tables import RetailTables


@pytest.fixture(scope="module")
def t(spark, odd_dir):
    return RetailTables(spark, odd_dir)


def _same(a, b):
    assert sorted(a.collect()) == sorted(b.select(*a.columns).collect())


def test_top_up_and_tier_jobs_are_idempotent(t):
    once = inventory.top_up_low_stock(t.stocks)
    _same(inventory.top_up_low_stock(once), once)
    tiers = sales.assign_loyalty_tier(t.customers)
    _same(sales.assign_loyalty_tier(tiers), tiers)
    refreshed = sales.refresh_customer_spend(t.customers, t.store_orders, t.order_items)
    _same(sales.refresh_customer_spend(refreshed, t.store_orders, t.order_items), refreshed)
    assert sales.customer_total_drift(refreshed, t.store_orders, t.order_items).count() == 0


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


@pytest.mark.parametrize(
    "name",
    [
        "customer_spend_status", "customer_yearly_summary", "order_invoice", "restock_existing_stocks",
        "restock_upsert_stocks", "auto_replenish", "loyalty_tier_upgrades", "price_history_summary",
        "approx_buyers_per_product", "order_total_quantiles", "product_search", "discontinue_with_replacement_lines",
        "referential_integrity_report", "category_year_sales",
    ],
)
def test_plans_stay_in_the_jvm(spark, odd_dir, name):
    df = getattr(jobs, name)(spark, odd_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES)


def test_one_year_of_staff_sales_is_a_pushed_date_range(t):
    one = sales.staff_year_sales(t.store_orders, t.order_items, 2024)
    all_years = sales.staff_year_sales(t.store_orders, t.order_items).filter("year = 2024")
    _same(one, all_years)
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(order_date,2024-01-01)" in plan
