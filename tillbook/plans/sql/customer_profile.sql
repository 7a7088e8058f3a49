-- Per customer: order count, order spend, spend status, order tier and stored-total tier.
WITH orders AS (
    SELECT DISTINCT order_id, customer_id FROM store_orders WHERE customer_id IS NOT NULL
),
counts AS (SELECT customer_id, COUNT(*) AS n FROM orders GROUP BY 1),
spend AS (
    SELECT o.customer_id, SUM(i.quantity * i.unit_price) AS spend
    FROM orders o JOIN order_items i ON i.order_id = o.order_id GROUP BY 1
),
joined AS (
    SELECT c.customer_id, COALESCE(n.n, 0) AS order_count,
           CAST(COALESCE(s.spend, 0) AS DECIMAL(18,2)) AS spend, c.total_spent
    FROM customers c
    LEFT JOIN counts n ON n.customer_id = c.customer_id
    LEFT JOIN spend s ON s.customer_id = c.customer_id
)
SELECT customer_id, order_count, spend,
       CASE WHEN spend > 5000 THEN 'VIP' ELSE 'Regular' END AS spend_status,
       CASE WHEN spend > 5000 THEN 'Platinum' WHEN spend BETWEEN 3000 AND 5000 THEN 'Gold'
            WHEN spend BETWEEN 1000 AND 2999 THEN 'Silver' ELSE 'Bronze' END AS order_tier,
       CASE WHEN total_spent >= 10000 THEN 'Platinum' WHEN total_spent >= 5000 THEN 'Gold'
            WHEN total_spent >= 1000 THEN 'Silver' ELSE 'Bronze' END AS stored_tier
FROM joined
