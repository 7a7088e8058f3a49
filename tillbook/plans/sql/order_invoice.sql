-- Per order with lines: subtotal, exact bulk discount, shipping fee and amount due.
WITH orders AS (SELECT DISTINCT order_id FROM store_orders),
lines AS (
    SELECT order_id, quantity * unit_price AS v,
           CASE WHEN quantity BETWEEN 1 AND 2 THEN 0 WHEN quantity BETWEEN 3 AND 5 THEN 5
                WHEN quantity BETWEEN 6 AND 9 THEN 10 ELSE 15 END AS pct
    FROM order_items
),
totals AS (
    SELECT l.order_id, CAST(SUM(v) AS DECIMAL(18,2)) AS subtotal, SUM(v * pct * 0.01) AS discount
    FROM lines l JOIN orders o ON o.order_id = l.order_id
    GROUP BY 1
),
shipped AS (
    SELECT *, CAST(CASE WHEN subtotal > 100 THEN 0 WHEN subtotal BETWEEN 50 AND 99 THEN 5.99
                        ELSE 12.99 END AS DECIMAL(10,2)) AS shipping_cost
    FROM totals
)
SELECT order_id, subtotal, CAST(discount AS DECIMAL(20,4)) AS discount, shipping_cost,
       CAST(subtotal - discount + shipping_cost AS DECIMAL(20,4)) AS amount_due
FROM shipped
