SELECT o.order_id, o.staff_id, o.order_date, o.store_id AS order_store_id, s.store_id AS staff_store_id
FROM (SELECT DISTINCT order_id, staff_id, order_date, store_id FROM store_orders) o
JOIN staff s ON s.staff_id = o.staff_id AND s.store_id <> o.store_id
