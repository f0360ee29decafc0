SELECT year(order_date)::INTEGER AS year,
       sum(sales_amount)::BIGINT AS total_sales,
       count(DISTINCT customer_key) AS total_customers,
       sum(quantity)::BIGINT AS total_quantity
FROM fact_sales
WHERE order_date IS NOT NULL
GROUP BY year(order_date)
ORDER BY 1
