-- Every product with its list-price band; gaps and NULL prices are Luxury.
SELECT product_id, product_name, list_price,
       CASE WHEN list_price < 300 THEN 'Budget'
            WHEN list_price BETWEEN 300 AND 800 THEN 'Mid-Range'
            WHEN list_price BETWEEN 801 AND 2000 THEN 'Premium'
            ELSE 'Luxury' END AS price_category
FROM products
