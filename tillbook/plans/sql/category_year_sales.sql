-- Revenue and units per product category and order year.
WITH orders AS (SELECT DISTINCT order_id, order_date FROM store_orders)
SELECT p.category_id, CAST(year(o.order_date) AS INTEGER) AS year,
       CAST(SUM(i.quantity) AS BIGINT) AS units,
       CAST(SUM(i.quantity * i.unit_price) AS DECIMAL(18,2)) AS revenue
FROM order_items i
JOIN orders o ON o.order_id = i.order_id
JOIN products p ON p.product_id = i.product_id
GROUP BY 1, 2
