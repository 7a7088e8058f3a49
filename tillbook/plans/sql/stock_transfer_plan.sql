WITH gives AS (
    SELECT product_id, store_id, SUM(quantity - 20) OVER w AS upto, upto - (quantity - 20) AS since
    FROM stocks WHERE quantity > 20 WINDOW w AS (PARTITION BY product_id ORDER BY store_id)
), needs AS (
    SELECT product_id, store_id, SUM(10 - quantity) OVER w AS upto, upto - (10 - quantity) AS since
    FROM stocks WHERE quantity < 10 WINDOW w AS (PARTITION BY product_id ORDER BY store_id)
)
SELECT g.product_id, g.store_id AS from_store_id, n.store_id AS to_store_id, LEAST(g.upto, n.upto) - GREATEST(g.since, n.since) AS units
FROM gives g JOIN needs n ON g.product_id = n.product_id AND g.since < n.upto AND n.since < g.upto
