"""The SQL functions agree with the Column rules, and the table function with the plan."""

import pytest
from pyspark.sql import functions as F

from tillbook.functions import rules
from tillbook.functions.sql import register_sql_functions, register_yearly_summary
from tillbook.plans import catalog
from tillbook.plans.sales import customer_yearly_summary
from tillbook.sources.tables import RetailTables


def test_sql_functions_match_column_rules(spark, odd_dir):
    t = RetailTables(spark, odd_dir)
    t.products.createOrReplaceTempView("products")
    t.order_items.createOrReplaceTempView("order_items")
    register_sql_functions(spark)
    lines = spark.sql(
        "SELECT order_id, product_id, quantity, unit_price, bulk_discount_pct(quantity) AS discount_pct FROM order_items"
    )
    via_rules = t.order_items.select(rules.bulk_discount_pct("quantity").alias("d"))
    assert sorted(r[0] for r in lines.select("discount_pct").collect()) == sorted(r[0] for r in via_rules.collect())
    totals = spark.sql(
        "SELECT order_id, CAST(SUM(quantity * unit_price) AS DECIMAL(18,2)) AS t FROM order_items GROUP BY order_id"
    )
    both = totals.select(F.expr("shipping_cost(t)").alias("a"), rules.shipping_cost("t").alias("b"))
    assert both.filter(~F.col("a").eqNullSafe(F.col("b"))).count() == 0
    bands = t.products.select(F.expr("price_category(list_price)").alias("a"), rules.price_category("list_price").alias("b"))
    assert bands.filter(F.col("a") != F.col("b")).count() == 0
    ranged = spark.sql("SELECT * FROM products_in_price_range(300.00, 800.00)")
    expected = catalog.products_in_price_range(t.products, "300.00", "800.00").drop("product_id")
    assert sorted(ranged.collect()) == sorted(expected.collect())


def test_strict_category_delete_raises(spark, odd_dir):
    t = RetailTables(spark, odd_dir)
    with pytest.raises(catalog.CategoryDeleteRefused):
        catalog.guarded_category_delete(t.category_deletes, t.categories, t.products, strict=True)


def test_yearly_summary_of_one_customer_in_sql(spark, odd_dir):
    t = RetailTables(spark, odd_dir)
    register_yearly_summary(spark, t.store_orders, t.order_items)
    found = spark.sql("SELECT * FROM customer_yearly_summary(1)")
    expected = customer_yearly_summary(t.store_orders, t.order_items).filter("customer_id = 1").drop("customer_id")
    assert sorted(found.collect()) == sorted(expected.collect()) and found.count()
