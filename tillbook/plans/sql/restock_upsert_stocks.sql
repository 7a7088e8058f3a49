-- Stocks after restock requests with inserts: each pair ends at the amounts added since its
-- last NULL amount (plus the stored quantity when there was none).
WITH agg AS (
    SELECT store_id, product_id,
           COUNT(*) FILTER (WHERE restock_qty IS NULL) AS nulls,
           MAX(request_id) FILTER (WHERE restock_qty IS NULL) AS last_null,
           MAX(request_id) AS last_id
    FROM restock_requests GROUP BY 1, 2
),
tail AS (
    SELECT r.store_id, r.product_id, SUM(r.restock_qty) AS tail_sum
    FROM restock_requests r JOIN agg a ON a.store_id = r.store_id AND a.product_id = r.product_id
    WHERE a.last_null IS NULL OR r.request_id > a.last_null
    GROUP BY 1, 2
)
SELECT COALESCE(s.store_id, a.store_id) AS store_id, COALESCE(s.product_id, a.product_id) AS product_id,
       CAST(CASE WHEN a.store_id IS NULL THEN s.quantity
                 WHEN a.last_null = a.last_id THEN NULL
                 WHEN a.nulls = 0 AND s.quantity IS NOT NULL THEN s.quantity + t.tail_sum
                 ELSE t.tail_sum END AS INTEGER) AS quantity
FROM stocks s
FULL JOIN agg a ON a.store_id = s.store_id AND a.product_id = s.product_id
LEFT JOIN tail t ON t.store_id = a.store_id AND t.product_id = a.product_id
