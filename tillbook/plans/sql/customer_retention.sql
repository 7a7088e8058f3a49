WITH active AS (
    SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS month FROM store_orders WHERE customer_id IS NOT NULL
), cohorts AS (
    SELECT customer_id, MIN(month) AS cohort_month FROM active GROUP BY customer_id
), sizes AS (
    SELECT cohort_month, COUNT(*) AS cohort_size FROM cohorts GROUP BY cohort_month
)
SELECT cohort_month, datediff('month', cohort_month, month) AS months_after, cohort_size, COUNT(*) AS active_customers
FROM active JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY ALL
