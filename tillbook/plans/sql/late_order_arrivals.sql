-- Orders that arrived more than two days after their order date.
WITH orders AS (SELECT DISTINCT order_id, store_id, order_date, created_at FROM store_orders)
SELECT order_id, store_id, order_date, created_at,
       CAST(date_diff('day', order_date, CAST(created_at AS DATE)) AS INTEGER) AS delay_days
FROM orders
WHERE date_diff('day', order_date, CAST(created_at AS DATE)) > 2
