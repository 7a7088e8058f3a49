-- Stocks after every placeable order request; NULL quantities make the stock NULL.
WITH placed AS (
    SELECT r.store_id, r.product_id, r.quantity FROM order_requests r
    WHERE r.customer_id IN (SELECT customer_id FROM customers)
      AND r.product_id IN (SELECT product_id FROM products)
),
taken AS (
    SELECT store_id, product_id, SUM(quantity) AS taken,
           COUNT(*) FILTER (WHERE quantity IS NULL) AS nulls
    FROM placed GROUP BY 1, 2
)
SELECT s.store_id, s.product_id,
       CAST(CASE WHEN t.store_id IS NULL THEN s.quantity WHEN t.nulls > 0 THEN NULL
                 ELSE s.quantity - t.taken END AS INTEGER) AS quantity
FROM stocks s LEFT JOIN taken t ON t.store_id = s.store_id AND t.product_id = s.product_id
