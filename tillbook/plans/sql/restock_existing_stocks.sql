-- Stocks after restock requests applied to existing rows: a NULL amount stores NULL for good.
WITH firsts AS (
    SELECT store_id, product_id, MIN(request_id) FILTER (WHERE restock_qty IS NULL) AS first_null
    FROM restock_requests GROUP BY 1, 2
),
added AS (
    SELECT r.store_id, r.product_id, SUM(r.restock_qty) AS added, BOOL_OR(f.first_null IS NOT NULL) AS nulled
    FROM restock_requests r JOIN firsts f ON f.store_id = r.store_id AND f.product_id = r.product_id
    GROUP BY 1, 2
)
SELECT s.store_id, s.product_id,
       CAST(CASE WHEN a.store_id IS NULL THEN s.quantity
                 WHEN a.nulled THEN NULL
                 ELSE s.quantity + a.added END AS INTEGER) AS quantity
FROM stocks s LEFT JOIN added a ON a.store_id = s.store_id AND a.product_id = s.product_id
