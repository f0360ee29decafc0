SELECT p.product_name, sum(f.sales_amount)::BIGINT AS revenue_generated
FROM fact_sales f
LEFT JOIN dim_products p ON f.product_key = p.product_key
GROUP BY p.product_name
ORDER BY revenue_generated ASC NULLS FIRST, p.product_name NULLS FIRST
LIMIT 5
