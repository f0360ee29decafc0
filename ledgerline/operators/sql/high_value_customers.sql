SELECT customer_key,
       sum(sales_amount)::BIGINT AS total_customer_sales,
       date_diff('day', max(order_date), DATE '2014-02-01')::INTEGER AS days_since_last_order
FROM fact_sales
GROUP BY customer_key
HAVING sum(sales_amount) >= 4000
