-- Line value each staff member sold per calendar year, with the printed message.
WITH orders AS (
    SELECT DISTINCT order_id, staff_id, order_date FROM store_orders WHERE staff_id IS NOT NULL
),
sales AS (
    SELECT o.staff_id, CAST(year(o.order_date) AS INTEGER) AS year,
           CAST(SUM(i.quantity * i.unit_price) AS DECIMAL(18,2)) AS total_sales
    FROM orders o JOIN order_items i ON i.order_id = o.order_id
    GROUP BY 1, 2
)
SELECT staff_id, year, total_sales,
       'Staff ' || CAST(staff_id AS VARCHAR) || ' Total Sales in ' || CAST(year AS VARCHAR) || ': '
           || CAST(total_sales AS VARCHAR) AS message
FROM sales
