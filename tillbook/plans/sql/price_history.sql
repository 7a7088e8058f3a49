-- Every distinct price assignment with the price it replaced: the product's previous update by
-- (updated_at, update_id), or the catalog price for its first. history_id is the update id.
WITH updates AS (SELECT DISTINCT * FROM price_updates),
ordered AS (
    SELECT u.*,
           LAG(list_price) OVER (PARTITION BY product_id ORDER BY updated_at, update_id) AS previous,
           ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY updated_at, update_id) AS k
    FROM updates u
)
SELECT o.update_id AS history_id, o.product_id,
       CASE WHEN o.k = 1 THEN p.list_price ELSE o.previous END AS old_price,
       o.list_price AS new_price, o.updated_at AS change_date, o.updated_by AS changed_by
FROM ordered o LEFT JOIN products p ON p.product_id = o.product_id
