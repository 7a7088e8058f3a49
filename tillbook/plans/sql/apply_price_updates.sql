-- Products with each updated product at the price of its last update by (updated_at, update_id).
WITH ranked AS (
    SELECT product_id, list_price,
           ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY updated_at DESC, update_id DESC) AS r
    FROM price_updates
)
SELECT p.product_id, p.product_name, p.brand_id, p.category_id, p.model_year,
       CASE WHEN l.product_id IS NOT NULL THEN l.list_price ELSE p.list_price END AS list_price
FROM products p LEFT JOIN ranked l ON l.product_id = p.product_id AND l.r = 1
