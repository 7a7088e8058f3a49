WITH edits AS (
    SELECT DISTINCT edit_id, product_id, list_price, edited_at, edited_by, date_trunc('minute', edited_at) AS burst_minute
    FROM price_edits
), bursts AS (
    SELECT product_id, burst_minute, count(*) AS edits_in_burst FROM edits GROUP BY ALL HAVING count(*) > 1
)
SELECT product_id, burst_minute, edits_in_burst, edit_id, list_price, edited_at, edited_by
FROM edits JOIN bursts USING (product_id, burst_minute)
