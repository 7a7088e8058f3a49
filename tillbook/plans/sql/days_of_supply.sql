WITH orders AS (
    SELECT DISTINCT order_id, store_id FROM store_orders WHERE order_date BETWEEN DATE '2025-10-03' AND DATE '2025-12-31'
), sold AS (
    SELECT store_id, product_id, SUM(quantity) AS units FROM order_items JOIN orders USING (order_id) GROUP BY ALL
)
SELECT store_id, product_id, quantity, COALESCE(units, 0) AS units_sold,
       CASE WHEN quantity <= 0 THEN 0.0::DOUBLE WHEN COALESCE(units, 0) > 0 THEN quantity * 90.0::DOUBLE / units END AS days_left
FROM stocks LEFT JOIN sold USING (store_id, product_id)
