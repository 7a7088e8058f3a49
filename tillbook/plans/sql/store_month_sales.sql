-- Orders with lines, units and revenue per store and month.
WITH orders AS (SELECT DISTINCT order_id, store_id, order_date FROM store_orders),
lines AS (
    SELECT o.store_id, CAST(date_trunc('month', o.order_date) AS DATE) AS month, o.order_id,
           i.quantity, i.quantity * i.unit_price AS v
    FROM orders o JOIN order_items i ON i.order_id = o.order_id
)
SELECT store_id, month, COUNT(DISTINCT order_id) AS order_count, CAST(SUM(quantity) AS BIGINT) AS units,
       CAST(SUM(v) AS DECIMAL(18,2)) AS revenue
FROM lines GROUP BY 1, 2
