SELECT min(order_date) AS first_order_date,
       max(order_date) AS last_order_date,
       sum(sales_amount)::BIGINT AS total_sales
FROM fact_sales
WHERE year(order_date) = 2013 AND month(order_date) = 1
