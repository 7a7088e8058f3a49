-- Per customer and order year: orders with lines, spend, and the mean line value in cents,
-- rounded half away from zero with integer arithmetic.
WITH orders AS (
    SELECT DISTINCT order_id, customer_id, order_date FROM store_orders WHERE customer_id IS NOT NULL
),
lines AS (
    SELECT o.customer_id, CAST(year(o.order_date) AS INTEGER) AS year, o.order_id,
           i.quantity * i.unit_price AS v
    FROM orders o JOIN order_items i ON i.order_id = o.order_id
),
agg AS (
    SELECT customer_id, year, COUNT(DISTINCT order_id) AS total_orders, SUM(v) AS s, COUNT(v) AS n
    FROM lines GROUP BY 1, 2
)
SELECT customer_id, year, total_orders, CAST(s AS DECIMAL(18,2)) AS total_spent,
       CASE WHEN n > 0 THEN CAST(
           CAST((CASE WHEN s < 0 THEN -1 ELSE 1 END)
                * ((CAST(abs(s) * 100 AS BIGINT) * 2 + n) // (2 * n)) AS DECIMAL(20,0)) * 0.01
           AS DECIMAL(18,2)) END AS avg_order_value
FROM agg
