-- Per product: units and revenue over lines of known orders, price band, stock on hand.
WITH sold AS (
    SELECT product_id, SUM(quantity) AS units, SUM(quantity * unit_price) AS revenue
    FROM order_items WHERE order_id IN (SELECT order_id FROM store_orders)
    GROUP BY 1
),
stock AS (
    SELECT product_id, SUM(quantity) AS on_hand, COUNT(*) AS rows_ FROM stocks GROUP BY 1
)
SELECT p.product_id, CAST(COALESCE(s.units, 0) AS BIGINT) AS units_sold,
       CAST(COALESCE(s.revenue, 0) AS DECIMAL(18,2)) AS revenue,
       CASE WHEN p.list_price < 300 THEN 'Budget' WHEN p.list_price BETWEEN 300 AND 800 THEN 'Mid-Range'
            WHEN p.list_price BETWEEN 801 AND 2000 THEN 'Premium' ELSE 'Luxury' END AS price_category,
       CAST(k.on_hand AS BIGINT) AS stock_on_hand, COALESCE(k.rows_, 0) AS store_count
FROM products p
LEFT JOIN sold s ON s.product_id = p.product_id
LEFT JOIN stock k ON k.product_id = p.product_id
