SELECT year(order_date)::INTEGER AS year, sum(sales_amount)::BIGINT AS total_sales
FROM fact_sales
WHERE month(order_date) = 1
GROUP BY year(order_date)
ORDER BY 1
