-- Each change of a customer's order-based tier as cumulative spend grows, order by order.
WITH orders AS (
    SELECT DISTINCT order_id, customer_id, order_date FROM store_orders
    WHERE customer_id IN (SELECT customer_id FROM customers)
),
valued AS (
    SELECT o.customer_id, o.order_id, o.order_date,
           COALESCE((SELECT SUM(i.quantity * i.unit_price) FROM order_items i WHERE i.order_id = o.order_id), 0) AS v
    FROM orders o
),
running AS (
    SELECT *, SUM(v) OVER (PARTITION BY customer_id ORDER BY order_date, order_id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
    FROM valued
),
tiered AS (
    SELECT customer_id, order_id, order_date, cum,
           CASE WHEN cum - v > 5000 THEN 'Platinum' WHEN cum - v BETWEEN 3000 AND 5000 THEN 'Gold'
                WHEN cum - v BETWEEN 1000 AND 2999 THEN 'Silver' ELSE 'Bronze' END AS previous_tier,
           CASE WHEN cum > 5000 THEN 'Platinum' WHEN cum BETWEEN 3000 AND 5000 THEN 'Gold'
                WHEN cum BETWEEN 1000 AND 2999 THEN 'Silver' ELSE 'Bronze' END AS new_tier
    FROM running
)
SELECT customer_id, order_id, order_date, CAST(cum AS DECIMAL(18,2)) AS cumulative_spent, previous_tier, new_tier
FROM tiered WHERE previous_tier <> new_tier
