-- Customers with total_spent recomputed from order lines and the stored tier reassigned.
WITH orders AS (
    SELECT DISTINCT order_id, customer_id FROM store_orders WHERE customer_id IS NOT NULL
),
spend AS (
    SELECT o.customer_id, CAST(SUM(i.quantity * i.unit_price) AS DECIMAL(18,2)) AS spend
    FROM orders o JOIN order_items i ON i.order_id = o.order_id
    GROUP BY 1
)
SELECT c.customer_id, c.full_name, c.email, c.city, c.created_at, s.spend AS total_spent,
       CASE WHEN s.spend >= 10000 THEN 'Platinum'
            WHEN s.spend >= 5000 THEN 'Gold'
            WHEN s.spend >= 1000 THEN 'Silver'
            ELSE 'Bronze' END AS loyalty_tier
FROM customers c LEFT JOIN spend s ON s.customer_id = c.customer_id
