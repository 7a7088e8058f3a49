-- The ten products with the highest revenue over lines of known orders.
WITH revenue AS (
    SELECT product_id, SUM(quantity * unit_price) AS revenue
    FROM order_items WHERE order_id IN (SELECT order_id FROM store_orders)
    GROUP BY 1
),
ranked AS (
    SELECT CAST(ROW_NUMBER() OVER (ORDER BY revenue DESC, product_id) AS INTEGER) AS rank,
           product_id, CAST(revenue AS DECIMAL(18,2)) AS revenue
    FROM revenue WHERE revenue IS NOT NULL
)
SELECT rank, product_id, revenue FROM ranked WHERE rank <= 10
