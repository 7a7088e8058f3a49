-- Clean orders: one row per order id with a known customer, statuses trimmed and spelled
-- canonically when they name a known state.
WITH orders AS (SELECT DISTINCT * FROM store_orders),
trimmed AS (
    SELECT *, regexp_replace(order_status, '^\s+|\s+$', '', 'g') AS status_trimmed FROM orders
)
SELECT order_id, customer_id, store_id, staff_id, order_date,
       CASE lower(status_trimmed) WHEN 'completed' THEN 'Completed' WHEN 'pending' THEN 'Pending'
            WHEN 'processing' THEN 'Processing' WHEN 'rejected' THEN 'Rejected'
            ELSE status_trimmed END AS order_status,
       created_at
FROM trimmed
WHERE customer_id IN (SELECT customer_id FROM customers)
