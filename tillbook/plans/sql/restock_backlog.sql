-- Restock requests for (store, product) pairs without a stock row, per pair.
SELECT r.store_id, r.product_id, COUNT(*) AS request_count,
       CAST(SUM(r.restock_qty) AS BIGINT) AS requested_qty,
       MIN(r.requested_at) AS first_requested_at, MAX(r.requested_at) AS last_requested_at
FROM restock_requests r
WHERE NOT EXISTS (SELECT 1 FROM stocks s WHERE s.store_id = r.store_id AND s.product_id = r.product_id)
GROUP BY 1, 2
