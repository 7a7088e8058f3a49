-- Products priced from 300.00 to 800.00 inclusive.
SELECT product_id, product_name, list_price, brand_id, category_id
FROM products WHERE list_price BETWEEN 300.00 AND 800.00
