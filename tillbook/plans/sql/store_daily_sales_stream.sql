-- Per store and order day with a line: distinct orders with lines and their revenue.
WITH orders AS (SELECT DISTINCT order_id, store_id, order_date FROM store_orders)
SELECT o.store_id, o.order_date, COUNT(DISTINCT o.order_id) AS order_count,
       CAST(SUM(i.quantity * i.unit_price) AS DECIMAL(18,2)) AS revenue
FROM orders o JOIN order_items i ON i.order_id = o.order_id
GROUP BY 1, 2
