-- Products of category 1.
SELECT product_id, product_name, brand_id, category_id, model_year, list_price
FROM products WHERE category_id = 1
