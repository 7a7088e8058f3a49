"""The shop's rules as Spark SQL functions, for callers who work in SQL.

``register_sql_functions(spark)`` creates session-scoped SQL functions (bodies are SQL
expressions, inlined by the optimizer like any other expression, so no Python runs per
row) and a table function over a products view:

* ``shipping_cost(order_total)`` and ``bulk_discount_pct(quantity)``;
* ``price_category(list_price)``;
* ``products_in_price_range(min_price, max_price)``, over the view named ``products``.

``register_yearly_summary(spark, store_orders, order_items)`` adds the table function
``customer_yearly_summary(customer_id)``.

They state the same rules as ``tillbook.functions.rules``; the tests check that both agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.plans.sales import customer_yearly_summary

FUNCTIONS = [
    """CREATE OR REPLACE TEMPORARY FUNCTION shipping_cost(order_total DECIMAL(18,2))
       RETURNS DECIMAL(10,2)
       RETURN CAST(CASE WHEN order_total > 100 THEN 0
                        WHEN order_total BETWEEN 50 AND 99 THEN 5.99
                        ELSE 12.99 END AS DECIMAL(10,2))""",
    """CREATE OR REPLACE TEMPORARY FUNCTION bulk_discount_pct(quantity INT)
       RETURNS INT
       RETURN CASE WHEN quantity BETWEEN 1 AND 2 THEN 0
                   WHEN quantity BETWEEN 3 AND 5 THEN 5
                   WHEN quantity BETWEEN 6 AND 9 THEN 10
                   ELSE 15 END""",
    """CREATE OR REPLACE TEMPORARY FUNCTION price_category(list_price DECIMAL(10,2))
       RETURNS STRING
       RETURN CASE WHEN list_price < 300 THEN 'Budget'
                   WHEN list_price BETWEEN 300 AND 800 THEN 'Mid-Range'
                   WHEN list_price BETWEEN 801 AND 2000 THEN 'Premium'
                   ELSE 'Luxury' END""",
]

PRICE_RANGE_TABLE_FUNCTION = """CREATE OR REPLACE TEMPORARY FUNCTION products_in_price_range(
        min_price DECIMAL(10,2), max_price DECIMAL(10,2))
    RETURNS TABLE (product_name STRING, list_price DECIMAL(10,2), brand_id INT, category_id INT)
    RETURN SELECT product_name, list_price, brand_id, category_id FROM products
           WHERE list_price BETWEEN min_price AND max_price"""


def register_sql_functions(spark: SparkSession, *, with_table_function: bool = True) -> None:
    """Create the rule functions in this session; the table function needs a ``products`` view."""
    for statement in FUNCTIONS:
        spark.sql(statement)
    if with_table_function:
        spark.sql(PRICE_RANGE_TABLE_FUNCTION)


YEARLY_SUMMARY_TABLE_FUNCTION = """CREATE OR REPLACE TEMPORARY FUNCTION customer_yearly_summary(customer BIGINT)
    RETURNS TABLE (year INT, total_orders BIGINT, total_spent DECIMAL(18,2), avg_order_value DECIMAL(18,2))
    RETURN SELECT year, total_orders, total_spent, avg_order_value FROM customer_yearly_summaries
           WHERE customer_id = customer"""


def register_yearly_summary(spark: SparkSession, store_orders: DataFrame, order_items: DataFrame) -> None:
    """Offer the yearly summary of one customer as a table function over the given orders and lines."""
    customer_yearly_summary(store_orders, order_items).createOrReplaceTempView("customer_yearly_summaries")
    spark.sql(YEARLY_SUMMARY_TABLE_FUNCTION)
