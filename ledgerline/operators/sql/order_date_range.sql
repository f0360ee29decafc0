SELECT min(order_date) AS first_order_date,
       max(order_date) AS last_order_date,
       date_diff('year', min(order_date), max(order_date))::INTEGER AS years_of_sale,
       date_diff('month', min(order_date), max(order_date))::INTEGER AS months_of_sale
FROM fact_sales
