SELECT count(customer_key) AS total_customers, count(DISTINCT customer_key) AS distinct_customers
FROM dim_customers
