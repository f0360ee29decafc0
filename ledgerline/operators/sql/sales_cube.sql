SELECT order_year::INTEGER AS order_year, country, category,
       grouping(order_year) = 1 AS all_years, grouping(country) = 1 AS all_countries, grouping(category) = 1 AS all_categories,
       sum(sales_amount)::BIGINT AS total_sales, sum(quantity)::BIGINT AS total_quantity,
       count(DISTINCT customer_key) AS total_customers
FROM (
    SELECT year(f.order_date) AS order_year, c.country, p.category, f.sales_amount, f.quantity, f.customer_key
    FROM fact_sales f
    LEFT JOIN dim_customers c USING (customer_key)
    LEFT JOIN dim_products p USING (product_key)
    WHERE f.order_date IS NOT NULL) lines
GROUP BY CUBE (order_year, country, category)
HAVING count(*) > 0
