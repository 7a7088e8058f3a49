-- Per store: stock rows well stocked, moderate and low.
SELECT store_id,
       COUNT(*) FILTER (WHERE quantity > 20) AS well_stocked,
       COUNT(*) FILTER (WHERE quantity BETWEEN 10 AND 20) AS moderate,
       COUNT(*) FILTER (WHERE quantity IS NULL OR quantity < 10) AS low
FROM stocks GROUP BY 1
