-- Per retirement request: lines, revenue and stock units of its product, and whether it
-- would be refused.
WITH lines AS (
    SELECT product_id, COUNT(*) AS n, SUM(quantity * unit_price) AS revenue FROM order_items GROUP BY 1
),
stock AS (SELECT product_id, SUM(quantity) AS units FROM stocks GROUP BY 1)
SELECT r.request_id, r.product_id, r.replacement_product_id,
       COALESCE(l.n, 0) AS line_count,
       CAST(COALESCE(l.revenue, 0) AS DECIMAL(18,2)) AS revenue,
       CAST(COALESCE(k.units, 0) AS BIGINT) AS stock_units,
       COALESCE(l.n, 0) > 0 AND r.replacement_product_id IS NULL AS would_refuse
FROM discontinue_requests r
LEFT JOIN lines l ON l.product_id = r.product_id
LEFT JOIN stock k ON k.product_id = r.product_id
