-- Q4 2025 sales per staff member with the flat and the tiered bonus side by side.
WITH orders AS (
    SELECT DISTINCT order_id, staff_id FROM store_orders
    WHERE staff_id IS NOT NULL AND order_date BETWEEN DATE '2025-10-01' AND DATE '2025-12-31'
),
sales AS (
    SELECT o.staff_id, CAST(SUM(i.quantity * i.unit_price) AS DECIMAL(18,2)) AS total_sales
    FROM orders o JOIN order_items i ON i.order_id = o.order_id
    GROUP BY 1
)
SELECT st.staff_id, s.total_sales,
       CAST(s.total_sales * CASE WHEN s.total_sales >= 5000 THEN 0.10
                                 WHEN s.total_sales BETWEEN 3000 AND 4999 THEN 0.05
                                 ELSE 0.02 END AS DECIMAL(20,4)) AS bonus_flat,
       CAST(s.total_sales * CASE WHEN s.total_sales >= 10000 THEN 0.10
                                 WHEN s.total_sales >= 5000 THEN 0.05
                                 ELSE 0.02 END AS DECIMAL(20,4)) AS bonus_tiered
FROM staff st LEFT JOIN sales s ON s.staff_id = st.staff_id
