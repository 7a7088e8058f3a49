-- Retirement refused while any order line names the product.
WITH lines AS (SELECT product_id, COUNT(*) AS n FROM order_items GROUP BY 1)
SELECT r.request_id, r.product_id, COALESCE(l.n, 0) AS line_count,
       CASE WHEN COALESCE(l.n, 0) > 0 THEN 'Cannot discontinue product, pending orders exist.'
            ELSE 'Product discontinued successfully.' END AS status
FROM discontinue_requests r LEFT JOIN lines l ON l.product_id = r.product_id
