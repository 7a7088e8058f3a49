-- Every customer with an e-mail, keyed by the trimmed lower-cased address.
SELECT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_key, customer_id, full_name, email
FROM customers WHERE email IS NOT NULL
