-- Customers whose stored total_spent differs from the total of their order lines.
WITH orders AS (
    SELECT DISTINCT order_id, customer_id FROM store_orders WHERE customer_id IS NOT NULL
),
spend AS (
    SELECT o.customer_id, CAST(SUM(i.quantity * i.unit_price) AS DECIMAL(18,2)) AS spend
    FROM orders o JOIN order_items i ON i.order_id = o.order_id
    GROUP BY 1
)
SELECT c.customer_id, c.total_spent AS stored_total, s.spend AS recomputed_total,
       CAST(s.spend - c.total_spent AS DECIMAL(18,2)) AS difference
FROM customers c LEFT JOIN spend s ON s.customer_id = c.customer_id
WHERE c.total_spent IS DISTINCT FROM s.spend
