SELECT count(DISTINCT c.customer_key) AS customers_with_orders
FROM dim_customers c
JOIN fact_sales f ON f.customer_key = c.customer_key
