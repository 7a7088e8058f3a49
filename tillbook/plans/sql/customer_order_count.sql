-- For each customer id named by an order request: does it exist, and how many orders it has.
WITH asked AS (
    SELECT DISTINCT customer_id FROM order_requests WHERE customer_id IS NOT NULL
),
counts AS (
    SELECT customer_id, COUNT(DISTINCT order_id) AS n
    FROM store_orders WHERE customer_id IS NOT NULL GROUP BY 1
)
SELECT a.customer_id,
       c.customer_id IS NOT NULL AS customer_exists,
       CASE WHEN c.customer_id IS NOT NULL THEN COALESCE(n.n, 0) END AS order_count,
       CASE WHEN c.customer_id IS NULL THEN 'Customer does not exist' END AS message
FROM asked a
LEFT JOIN customers c ON c.customer_id = a.customer_id
LEFT JOIN counts n ON n.customer_id = a.customer_id
