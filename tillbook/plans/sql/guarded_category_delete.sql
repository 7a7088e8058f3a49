-- Category deletes, all or nothing per batch: a batch with any used category is refused.
WITH flagged AS (
    SELECT d.request_id, d.batch_id, d.category_id,
           EXISTS (SELECT 1 FROM products p WHERE p.category_id = d.category_id) AS has_products
    FROM category_deletes d
),
batches AS (SELECT batch_id, BOOL_OR(has_products) AS blocked FROM flagged GROUP BY 1)
SELECT f.request_id, f.batch_id, f.category_id, f.has_products, NOT b.blocked AS deleted,
       CASE WHEN b.blocked THEN 'Cannot delete category with associated products.' END AS message
FROM flagged f JOIN batches b ON b.batch_id = f.batch_id
