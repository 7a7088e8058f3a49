-- Restock requests applied in request order to existing rows: found while the row exists
-- with a quantity and no earlier request stored NULL.
WITH seq AS (
    SELECT r.*,
           COALESCE(SUM(restock_qty) OVER w, 0) AS before,
           COALESCE(COUNT(*) FILTER (WHERE restock_qty IS NULL) OVER w, 0) AS nulls_before
    FROM restock_requests r
    WINDOW w AS (PARTITION BY store_id, product_id ORDER BY request_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
judged AS (
    SELECT q.*, s.quantity AS stored,
           s.quantity IS NOT NULL AND q.nulls_before = 0 AS found
    FROM seq q LEFT JOIN stocks s ON s.store_id = q.store_id AND s.product_id = q.product_id
)
SELECT request_id, store_id, product_id,
       CAST(CASE WHEN found THEN stored + before END AS INTEGER) AS old_qty,
       CAST(CASE WHEN found THEN stored + before + restock_qty END AS INTEGER) AS new_qty,
       CASE WHEN found THEN 'Success' ELSE 'Product not found' END AS status
FROM judged
