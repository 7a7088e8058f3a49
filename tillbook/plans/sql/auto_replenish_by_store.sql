-- Each stock row gains the reorder amount of its own quantity.
SELECT store_id, product_id,
       CAST(quantity + CASE WHEN quantity < 10 THEN 50 WHEN quantity < 50 THEN 20 ELSE 0 END AS INTEGER) AS quantity
FROM stocks
