-- Every customer's orders with lines and their totals, oldest first.
WITH orders AS (
    SELECT DISTINCT order_id, customer_id, order_date FROM store_orders
    WHERE customer_id IS NOT NULL
),
totals AS (
    SELECT order_id, SUM(quantity * unit_price) AS total FROM order_items GROUP BY 1
)
SELECT o.customer_id, o.order_id, o.order_date, CAST(t.total AS DECIMAL(18,2)) AS order_total
FROM orders o JOIN totals t ON t.order_id = o.order_id
ORDER BY o.customer_id, o.order_date, o.order_id
