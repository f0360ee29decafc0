, active AS (
    SELECT DISTINCT customer_key, date_trunc('month', order_date)::DATE AS month,
           date_trunc('month', min(order_date) OVER (PARTITION BY customer_key))::DATE AS cohort_month
    FROM fact_sales
    WHERE customer_key IS NOT NULL AND order_date IS NOT NULL
),
sizes AS (
    SELECT cohort_month, count(DISTINCT customer_key) AS cohort_size FROM active GROUP BY cohort_month
)
SELECT cohort_month, date_diff('month', cohort_month, month)::INTEGER AS months_since_first,
       cohort_size, count(*) AS active_customers,
       ((20000 * count(*) + cohort_size) // (2 * cohort_size))::DOUBLE / 100 AS retention_percent
FROM active JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month, cohort_size
