-- Stocks minus the quantity of every order line at its order's store; NULL quantities make
-- the stock NULL, and lines of unknown orders are ignored.
WITH orders AS (SELECT DISTINCT order_id, store_id FROM store_orders),
taken AS (
    SELECT o.store_id, i.product_id, SUM(i.quantity) AS taken,
           COUNT(*) FILTER (WHERE i.quantity IS NULL) AS nulls
    FROM order_items i JOIN orders o ON o.order_id = i.order_id
    GROUP BY 1, 2
)
SELECT s.store_id, s.product_id,
       CAST(CASE WHEN t.store_id IS NULL THEN s.quantity WHEN t.nulls > 0 THEN NULL
                 ELSE s.quantity - t.taken END AS INTEGER) AS quantity
FROM stocks s LEFT JOIN taken t ON t.store_id = s.store_id AND t.product_id = s.product_id
