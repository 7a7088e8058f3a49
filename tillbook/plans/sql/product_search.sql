-- Products whose name contains 'trail' in any case, priced 100 to 2000, by name then id.
SELECT product_id, product_name, brand_id, category_id, model_year, list_price
FROM products
WHERE lower(product_name) LIKE '%trail%' AND list_price >= 100.00 AND list_price <= 2000.00
ORDER BY lower(product_name), product_id
