-- Bulk discount percent of every order line.
SELECT order_id, product_id, quantity, unit_price,
       CAST(CASE WHEN quantity BETWEEN 1 AND 2 THEN 0
                 WHEN quantity BETWEEN 3 AND 5 THEN 5
                 WHEN quantity BETWEEN 6 AND 9 THEN 10
                 ELSE 15 END AS INTEGER) AS discount_pct
FROM order_items
