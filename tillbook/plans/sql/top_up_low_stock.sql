-- Stock below 5 raised by tens until it reaches 5.
SELECT store_id, product_id,
       CAST(CASE WHEN quantity < 5 THEN quantity + 10 * CAST(ceil((5 - quantity) / 10.0) AS INTEGER)
                 ELSE quantity END AS INTEGER) AS quantity
FROM stocks
