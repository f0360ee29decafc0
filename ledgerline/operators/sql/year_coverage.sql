SELECT min(order_date) AS first_order_date,
       max(order_date) AS last_order_date,
       date_diff('month', min(order_date), max(order_date))::INTEGER AS months_of_sale,
       sum(sales_amount)::BIGINT AS total_sales
FROM fact_sales
WHERE year(order_date) = 2014
