-- Orders dated in the fourth quarter of 2025, five columns.
SELECT DISTINCT order_id, order_date, customer_id, store_id, order_status
FROM store_orders WHERE order_date BETWEEN DATE '2025-10-01' AND DATE '2025-12-31'
