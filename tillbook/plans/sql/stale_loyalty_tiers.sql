-- Customers whose stored tier is not the tier of their stored total (NULL tiers included).
WITH expected AS (
    SELECT customer_id, total_spent, loyalty_tier AS stored_tier,
           CASE WHEN total_spent >= 10000 THEN 'Platinum' WHEN total_spent >= 5000 THEN 'Gold'
                WHEN total_spent >= 1000 THEN 'Silver' ELSE 'Bronze' END AS expected_tier
    FROM customers
)
SELECT * FROM expected WHERE stored_tier IS DISTINCT FROM expected_tier
