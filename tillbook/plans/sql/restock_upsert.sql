-- Restock requests in request order with inserts. A pair's requests split into runs at NULL
-- amounts: a NULL amount stores NULL (and ends its run), and the next request starts the
-- quantity again from its own amount. Run 0 starts from the stored quantity, if any.
WITH seq AS (
    SELECT r.*,
           COUNT(*) FILTER (WHERE restock_qty IS NULL) OVER (
               PARTITION BY store_id, product_id ORDER BY request_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS run
    FROM restock_requests r
),
runs AS (
    SELECT q.*,
           SUM(restock_qty) OVER (PARTITION BY store_id, product_id, run ORDER BY request_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS run_before,
           ROW_NUMBER() OVER (PARTITION BY store_id, product_id, run ORDER BY request_id) AS pos
    FROM seq q
),
olds AS (
    SELECT u.request_id, u.store_id, u.product_id, u.restock_qty,
           CASE WHEN u.run = 0 AND s.quantity IS NOT NULL THEN s.quantity + COALESCE(u.run_before, 0)
                WHEN u.pos = 1 THEN NULL
                ELSE u.run_before END AS old_qty
    FROM runs u LEFT JOIN stocks s ON s.store_id = u.store_id AND s.product_id = u.product_id
)
SELECT request_id, store_id, product_id, CAST(old_qty AS INTEGER) AS old_qty,
       CAST(CASE WHEN restock_qty IS NULL THEN NULL WHEN old_qty IS NULL THEN restock_qty
                 ELSE old_qty + restock_qty END AS INTEGER) AS new_qty,
       TRUE AS success
FROM olds
