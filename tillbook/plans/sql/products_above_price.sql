-- How many products are priced strictly above 1500.00, with the printed message.
SELECT CAST(1500.00 AS DECIMAL(10,2)) AS threshold, COUNT(*) AS product_count,
       'Products above 1500.00: ' || CAST(COUNT(*) AS VARCHAR) AS message
FROM products WHERE list_price > 1500.00
