WITH orders AS (
    SELECT DISTINCT order_id, store_id, customer_id, order_date FROM store_orders
    WHERE lower(regexp_replace(order_status, '^\s+|\s+$', '', 'g')) IN ('pending', 'processing')
), ordered AS (
    SELECT order_id, product_id, SUM(quantity) AS units_ordered FROM order_items GROUP BY ALL HAVING SUM(quantity) > 0
), waiting AS (
    SELECT *, -quantity - COALESCE(SUM(units_ordered) OVER (
        PARTITION BY store_id, product_id ORDER BY order_date DESC, order_id DESC
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS still_owed
    FROM ordered JOIN orders USING (order_id) JOIN stocks USING (store_id, product_id)
    WHERE quantity < 0
)
SELECT order_id, product_id, store_id, customer_id, order_date, units_ordered, LEAST(units_ordered, still_owed) AS units_short
FROM waiting
WHERE still_owed > 0
