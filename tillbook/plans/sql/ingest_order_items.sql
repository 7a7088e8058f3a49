-- Usable order lines (known order and product, positive quantity, non-negative price) with
-- their line value.
SELECT order_id, product_id, quantity, unit_price,
       CAST(quantity * unit_price AS DECIMAL(18,2)) AS line_value
FROM order_items
WHERE order_id IN (SELECT order_id FROM store_orders)
  AND product_id IN (SELECT product_id FROM products)
  AND quantity > 0 AND unit_price >= 0
