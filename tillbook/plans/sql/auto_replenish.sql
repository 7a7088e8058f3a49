-- Store-order replenishment: walk each product's rows by store id, adding every increment
-- to all of the product's rows.
WITH RECURSIVE ordered AS (
    SELECT product_id, quantity, ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY store_id) AS k
    FROM stocks
),
walk(product_id, k, added) AS (
    SELECT DISTINCT product_id, CAST(0 AS BIGINT), 0 FROM stocks
    UNION ALL
    SELECT w.product_id, w.k + 1,
           w.added + CASE WHEN o.quantity + w.added < 10 THEN 50
                          WHEN o.quantity + w.added < 50 THEN 20
                          ELSE 0 END
    FROM walk w JOIN ordered o ON o.product_id = w.product_id AND o.k = w.k + 1
),
final AS (
    SELECT product_id, arg_max(added, k) AS added FROM walk GROUP BY 1
)
SELECT s.store_id, s.product_id, CAST(s.quantity + f.added AS INTEGER) AS quantity
FROM stocks s JOIN final f ON f.product_id = s.product_id
