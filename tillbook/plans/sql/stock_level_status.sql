-- Every stock row labelled by its quantity on hand.
SELECT store_id, product_id, quantity,
       CASE WHEN quantity > 20 THEN 'Well stocked'
            WHEN quantity BETWEEN 10 AND 20 THEN 'Moderate stock'
            ELSE 'Low stock - reorder needed' END AS status
FROM stocks
