WITH spent AS (
    SELECT o.customer_id,
           COALESCE(SUM(i.quantity * i.unit_price) FILTER (YEAR(o.order_date) = 2024), 0) AS previous_spent,
           COALESCE(SUM(i.quantity * i.unit_price) FILTER (YEAR(o.order_date) = 2025), 0) AS current_spent
    FROM (SELECT DISTINCT order_id, customer_id, order_date FROM store_orders WHERE customer_id IS NOT NULL) o
    JOIN order_items i USING (order_id)
    GROUP BY o.customer_id
)
SELECT customer_id, previous_spent, current_spent, previous_spent - current_spent AS decline
FROM spent
WHERE current_spent < previous_spent
