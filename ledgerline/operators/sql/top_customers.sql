SELECT customer_key, sum(sales_amount)::BIGINT AS revenue_generated
FROM fact_sales
GROUP BY customer_key
ORDER BY revenue_generated DESC NULLS LAST, customer_key NULLS FIRST
LIMIT 10
