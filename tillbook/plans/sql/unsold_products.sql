-- Products that no order line names, with their number of stock rows.
SELECT p.product_id, p.product_name, p.category_id, p.list_price,
       (SELECT COUNT(*) FROM stocks s WHERE s.product_id = p.product_id) AS stock_rows
FROM products p
WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE i.product_id = p.product_id)
