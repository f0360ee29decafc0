, per_customer AS (
    SELECT customer_key, sum(sales_amount)::BIGINT AS purchase_till_date,
           min(order_date) AS first_order_date, max(order_date) AS last_order_date
    FROM fact_sales
    GROUP BY customer_key
),
labelled AS (
    SELECT s.customer_key,
           concat(c.first_name, ' ', c.last_name) AS customer_full_name,
           s.purchase_till_date, s.first_order_date, s.last_order_date,
           CASE WHEN date_diff('month', s.first_order_date, s.last_order_date) >= 12
                     AND s.purchase_till_date > 5000 THEN 'VIP'
                WHEN date_diff('month', s.first_order_date, s.last_order_date) >= 12
                     AND s.purchase_till_date <= 5000 THEN 'Regular'
                ELSE 'New' END AS customer_spending_behaviour
    FROM per_customer s
    LEFT JOIN dim_customers c ON s.customer_key = c.customer_key
)
SELECT customer_key, customer_full_name, purchase_till_date, first_order_date,
       last_order_date, customer_spending_behaviour,
       count(customer_key) OVER (PARTITION BY customer_spending_behaviour) AS num_cust_each_category
FROM labelled
ORDER BY customer_spending_behaviour DESC, purchase_till_date DESC NULLS LAST,
         customer_key NULLS FIRST
