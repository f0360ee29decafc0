SELECT c.customer_key,
       concat(c.first_name, c.last_name) AS customer_name,
       sum(f.sales_amount)::BIGINT AS revenue_by_customer
FROM dim_customers c
LEFT JOIN fact_sales f ON f.customer_key = c.customer_key
GROUP BY c.customer_key, c.first_name, c.last_name
ORDER BY revenue_by_customer NULLS FIRST
