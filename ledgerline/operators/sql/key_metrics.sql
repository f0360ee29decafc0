SELECT 'Total Sales' AS measure_name, sum(sales_amount)::BIGINT AS measure_value FROM fact_sales
UNION ALL
SELECT 'Total Number Of Items Sold', sum(quantity)::BIGINT FROM fact_sales
UNION ALL
SELECT 'Average Selling Price', (sum(price) // count(price))::BIGINT FROM fact_sales
UNION ALL
SELECT 'Total Number Of Orders', count(order_number) FROM fact_sales
UNION ALL
SELECT 'Total Orders Without Duplicates', count(DISTINCT order_number) FROM fact_sales
UNION ALL
SELECT 'Total Products', count(product_key) FROM dim_products
UNION ALL
SELECT 'Total Products Distinct', count(DISTINCT product_key) FROM dim_products
UNION ALL
SELECT 'Total Number Of Customers', count(customer_key) FROM dim_customers
UNION ALL
SELECT 'Total Number Of Distinct Customers', count(DISTINCT customer_key) FROM dim_customers
UNION ALL
SELECT 'Total Customers Who Placed Order', count(DISTINCT customer_key) FROM fact_sales
