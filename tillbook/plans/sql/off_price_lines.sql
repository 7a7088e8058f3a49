WITH updates AS (
    SELECT DISTINCT update_id, product_id, updated_at, list_price FROM price_updates
), days AS (
    SELECT DISTINCT product_id, order_date FROM order_items JOIN store_orders USING (order_id)
), priced AS (
    SELECT d.product_id, d.order_date,
           CASE WHEN EXISTS (FROM updates u WHERE u.product_id = d.product_id AND u.updated_at < d.order_date)
                THEN (SELECT u.list_price FROM updates u WHERE u.product_id = d.product_id AND u.updated_at < d.order_date
                      ORDER BY u.updated_at DESC, u.update_id DESC LIMIT 1)
                ELSE (SELECT MAX(p.list_price) FROM products p WHERE p.product_id = d.product_id) END AS opening_price,
           COALESCE((SELECT list(u.list_price) FROM updates u
                     WHERE u.product_id = d.product_id AND u.updated_at::DATE = d.order_date AND u.list_price IS NOT NULL), []) AS assigned
    FROM days d
)
SELECT order_id, product_id, order_date, quantity, unit_price, opening_price
FROM order_items JOIN (SELECT DISTINCT order_id, order_date FROM store_orders) USING (order_id) JOIN priced USING (product_id, order_date)
WHERE unit_price IS NOT NULL AND (opening_price IS NOT NULL OR len(assigned) > 0)
  AND unit_price IS DISTINCT FROM opening_price AND NOT list_contains(assigned, unit_price)
