-- Lifetime order spend per customer (0.00 if none) and the order-based loyalty tier.
WITH orders AS (
    SELECT DISTINCT order_id, customer_id FROM store_orders WHERE customer_id IS NOT NULL
),
spend AS (
    SELECT o.customer_id, SUM(i.quantity * i.unit_price) AS spend
    FROM orders o JOIN order_items i ON i.order_id = o.order_id
    GROUP BY o.customer_id
)
SELECT c.customer_id,
       CAST(COALESCE(s.spend, 0) AS DECIMAL(18,2)) AS total_spent,
       CASE WHEN COALESCE(s.spend, 0) > 5000 THEN 'Platinum'
            WHEN COALESCE(s.spend, 0) BETWEEN 3000 AND 5000 THEN 'Gold'
            WHEN COALESCE(s.spend, 0) BETWEEN 1000 AND 2999 THEN 'Silver'
            ELSE 'Bronze' END AS loyalty_tier
FROM customers c LEFT JOIN spend s ON s.customer_id = c.customer_id
