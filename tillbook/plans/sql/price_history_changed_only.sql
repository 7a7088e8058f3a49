-- Price assignments that changed the product's price (NULL equals NULL).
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
SELECT update_id, product_id, old_price, new_price, change_date, changed_by
FROM priced WHERE old_price IS DISTINCT FROM new_price
