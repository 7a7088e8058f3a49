-- Rows breaking each cross-table reference or value rule.
WITH orders AS (SELECT DISTINCT order_id, customer_id, staff_id FROM store_orders)
SELECT 'order_unknown_customer' AS check_name,
       (SELECT COUNT(*) FROM orders o WHERE o.customer_id IS NULL
            OR o.customer_id NOT IN (SELECT customer_id FROM customers)) AS violations
UNION ALL SELECT 'order_unknown_staff',
       (SELECT COUNT(*) FROM orders o WHERE o.staff_id IS NOT NULL
            AND o.staff_id NOT IN (SELECT staff_id FROM staff))
UNION ALL SELECT 'order_repeated_rows',
       (SELECT COUNT(*) - COUNT(DISTINCT order_id) FROM store_orders)
UNION ALL SELECT 'order_without_lines',
       (SELECT COUNT(*) FROM orders o WHERE o.order_id NOT IN (SELECT order_id FROM order_items))
UNION ALL SELECT 'line_unknown_order',
       (SELECT COUNT(*) FROM order_items i WHERE i.order_id NOT IN (SELECT order_id FROM orders))
UNION ALL SELECT 'line_unknown_product',
       (SELECT COUNT(*) FROM order_items i WHERE i.product_id NOT IN (SELECT product_id FROM products))
UNION ALL SELECT 'stock_unknown_product',
       (SELECT COUNT(*) FROM stocks s WHERE s.product_id NOT IN (SELECT product_id FROM products))
UNION ALL SELECT 'product_unknown_category',
       (SELECT COUNT(*) FROM products p WHERE p.category_id IS NOT NULL
            AND p.category_id NOT IN (SELECT category_id FROM categories))
