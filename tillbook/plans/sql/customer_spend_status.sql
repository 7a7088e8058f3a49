-- Every customer's total order line value, VIP above 5000, with the printed message.
WITH orders AS (
    SELECT DISTINCT order_id, customer_id FROM store_orders WHERE customer_id IS NOT NULL
),
spend AS (
    SELECT o.customer_id, SUM(i.quantity * i.unit_price) AS spend
    FROM orders o JOIN order_items i ON i.order_id = o.order_id
    GROUP BY o.customer_id
),
labelled AS (
    SELECT c.customer_id, s.spend,
           CASE WHEN s.spend > 5000 THEN 'VIP' ELSE 'Regular' END AS status
    FROM customers c LEFT JOIN spend s ON s.customer_id = c.customer_id
)
SELECT customer_id, CAST(spend AS DECIMAL(18,2)) AS total_spent, status,
       'Customer ' || CAST(customer_id AS VARCHAR) || ' is ' || status AS message
FROM labelled
