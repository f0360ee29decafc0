SELECT p.category, sum(f.sales_amount)::BIGINT AS total_revenue_generated
FROM dim_products p
LEFT JOIN fact_sales f ON f.product_key = p.product_key
GROUP BY p.category
ORDER BY total_revenue_generated DESC NULLS LAST
