-- Order total of every order named by a line, and the shipping fee that total pays.
WITH totals AS (
    SELECT order_id, SUM(quantity * unit_price) AS total FROM order_items GROUP BY 1
)
SELECT order_id, CAST(total AS DECIMAL(18,2)) AS order_total,
       CAST(CASE WHEN total > 100 THEN 0
                 WHEN total BETWEEN 50 AND 99 THEN 5.99
                 ELSE 12.99 END AS DECIMAL(10,2)) AS shipping_cost
FROM totals
