-- Sales per staff id (NULL included) in Q4 2025 with the flat three-step bonus rate.
WITH orders AS (
    SELECT DISTINCT order_id, staff_id FROM store_orders
    WHERE order_date BETWEEN DATE '2025-10-01' AND DATE '2025-12-31'
),
sales AS (
    SELECT o.staff_id, CAST(SUM(i.quantity * i.unit_price) AS DECIMAL(18,2)) AS total_sales
    FROM orders o JOIN order_items i ON i.order_id = o.order_id
    GROUP BY 1
),
rated AS (
    SELECT staff_id, total_sales,
           CAST(CASE WHEN total_sales >= 5000 THEN 0.10
                     WHEN total_sales BETWEEN 3000 AND 4999 THEN 0.05
                     ELSE 0.02 END AS DECIMAL(3,2)) AS bonus_rate
    FROM sales
)
SELECT staff_id, total_sales, bonus_rate, CAST(total_sales * bonus_rate AS DECIMAL(20,4)) AS bonus_amount
FROM rated
