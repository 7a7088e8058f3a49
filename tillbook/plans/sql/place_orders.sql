-- Outcome of every order request: unknown customer, else unknown product, else placed with
-- consecutive new order ids in request order.
WITH judged AS (
    SELECT r.request_id,
           CASE WHEN NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = r.customer_id) THEN 'Error: unknown customer'
                WHEN NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = r.product_id) THEN 'Error: unknown product'
                ELSE 'Placed' END AS status
    FROM order_requests r
),
numbered AS (
    SELECT request_id, (SELECT MAX(order_id) FROM store_orders)
           + ROW_NUMBER() OVER (ORDER BY request_id) AS order_id
    FROM judged WHERE status = 'Placed'
)
SELECT j.request_id, n.order_id, j.status
FROM judged j LEFT JOIN numbered n ON n.request_id = j.request_id
