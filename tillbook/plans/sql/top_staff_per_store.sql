-- The three best-selling staff members of each store in 2025.
WITH orders AS (
    SELECT DISTINCT order_id, store_id, staff_id FROM store_orders
    WHERE staff_id IS NOT NULL AND order_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
),
sales AS (
    SELECT o.store_id, o.staff_id, SUM(i.quantity * i.unit_price) AS sales
    FROM orders o JOIN order_items i ON i.order_id = o.order_id GROUP BY 1, 2
),
ranked AS (
    SELECT store_id, CAST(ROW_NUMBER() OVER (PARTITION BY store_id ORDER BY sales DESC, staff_id) AS INTEGER) AS rank,
           staff_id, CAST(sales AS DECIMAL(18,2)) AS sales
    FROM sales WHERE sales IS NOT NULL
)
SELECT store_id, rank, staff_id, sales FROM ranked WHERE rank <= 3
