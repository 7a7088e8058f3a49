-- Orders per store and normalized status.
WITH orders AS (SELECT DISTINCT order_id, store_id, order_status FROM store_orders)
SELECT store_id,
       CASE lower(regexp_replace(order_status, '^\s+|\s+$', '', 'g'))
            WHEN 'completed' THEN 'Completed' WHEN 'pending' THEN 'Pending'
            WHEN 'processing' THEN 'Processing' WHEN 'rejected' THEN 'Rejected'
            ELSE order_status END AS status,
       COUNT(*) AS order_count
FROM orders GROUP BY 1, 2
