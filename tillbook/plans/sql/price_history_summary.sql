-- Per updated product: updates, changes, catalog price, last price and who set it.
WITH updates AS (SELECT DISTINCT * FROM price_updates),
ordered AS (
    SELECT u.*,
           LAG(list_price) OVER (PARTITION BY product_id ORDER BY updated_at, update_id) AS previous,
           ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY updated_at, update_id) AS k
    FROM updates u
),
priced AS (
    SELECT o.update_id, o.product_id,
           CASE WHEN o.k = 1 THEN p.list_price ELSE o.previous END AS old_price,
           o.list_price AS new_price, o.updated_at AS change_date, o.updated_by AS changed_by, o.k
    FROM ordered o LEFT JOIN products p ON p.product_id = o.product_id
)
SELECT q.product_id, q.update_count, q.changed_count, p.list_price AS first_price,
       l.new_price AS last_price, l.changed_by AS last_updated_by
FROM (
    SELECT product_id, COUNT(*) AS update_count,
           COUNT(*) FILTER (WHERE old_price IS DISTINCT FROM new_price) AS changed_count,
           MAX(k) AS last_k
    FROM priced GROUP BY product_id
) q
JOIN priced l ON l.product_id = q.product_id AND l.k = q.last_k
LEFT JOIN products p ON p.product_id = q.product_id
