-- E-mail keys held by more than one customer, ignoring case and surrounding blanks.
WITH keyed AS (
    SELECT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_key, customer_id
    FROM customers WHERE email IS NOT NULL
)
SELECT email_key, COUNT(*) AS customer_count, list_sort(list_distinct(list(customer_id))) AS customer_ids
FROM keyed GROUP BY 1 HAVING COUNT(*) >= 2
