WITH closings AS (
    SELECT product_id, updated_at::DATE AS day, list_price FROM price_updates
    QUALIFY ROW_NUMBER() OVER (PARTITION BY product_id, updated_at::DATE ORDER BY updated_at DESC, update_id DESC) = 1
), prices AS (
    SELECT product_id, NULL::DATE AS day, list_price FROM products
    UNION ALL SELECT product_id, day, list_price FROM closings WHERE product_id IN (SELECT product_id FROM products)
), changes AS (
    SELECT * FROM prices
    QUALIFY day IS NULL OR list_price IS DISTINCT FROM LAG(list_price) OVER (PARTITION BY product_id ORDER BY day NULLS FIRST)
), periods AS (
    SELECT product_id, ROW_NUMBER() OVER w AS period, day AS first_day, (LEAD(day) OVER w - 1)::DATE AS last_day, list_price
    FROM changes WINDOW w AS (PARTITION BY product_id ORDER BY day NULLS FIRST)
), lines AS (
    SELECT product_id, order_date, quantity, unit_price
    FROM order_items JOIN (SELECT DISTINCT order_id, order_date FROM store_orders) USING (order_id)
)
SELECT p.product_id, period, first_day, last_day, list_price,
       COALESCE(SUM(quantity), 0) AS units_sold, COALESCE(SUM(quantity * unit_price), 0) AS revenue
FROM periods p LEFT JOIN lines l
  ON l.product_id = p.product_id AND (first_day IS NULL OR order_date >= first_day) AND (last_day IS NULL OR order_date <= last_day)
GROUP BY ALL
