SELECT c.country, sum(f.quantity)::BIGINT AS number_of_items_sold
FROM dim_customers c
LEFT JOIN fact_sales f ON f.customer_key = c.customer_key
GROUP BY c.country
ORDER BY number_of_items_sold NULLS FIRST
