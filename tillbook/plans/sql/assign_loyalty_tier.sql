-- Customers with the stored tier rewritten from the stored total spend.
SELECT customer_id, full_name, email, city, created_at, total_spent,
       CASE WHEN total_spent >= 10000 THEN 'Platinum'
            WHEN total_spent >= 5000 THEN 'Gold'
            WHEN total_spent >= 1000 THEN 'Silver'
            ELSE 'Bronze' END AS loyalty_tier
FROM customers
