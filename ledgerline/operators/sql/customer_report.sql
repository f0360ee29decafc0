, per_customer AS (
    SELECT customer_key,
           count(DISTINCT order_number) AS total_orders,
           min(order_date) AS first_order,
           max(order_date) AS last_order,
           sum(sales_amount)::BIGINT AS sales,
           sum(quantity)::BIGINT AS quantity,
           count(DISTINCT product_key) AS total_products
    FROM fact_sales
    WHERE customer_key IS NOT NULL
    GROUP BY customer_key
),
order_groups AS (
    SELECT customer_key, count(*) AS groups
    FROM (SELECT DISTINCT customer_key, order_number FROM fact_sales
          WHERE customer_key IS NOT NULL) o
    GROUP BY customer_key
),
assembled AS (
    SELECT c.customer_key, c.customer_id,
           concat(c.first_name, ' ', c.last_name) AS customer_full_name,
           CASE WHEN s.customer_key IS NOT NULL
                THEN (year(DATE '2012-01-28') - year(c.birthdate))::INTEGER END AS age_in_years,
           s.total_orders,
           s.last_order AS date_of_last_order,
           date_diff('month', s.first_order, s.last_order)::INTEGER AS customer_lifespan,
           date_diff('month', s.last_order, DATE '2014-01-28')::INTEGER AS recency,
           s.sales AS total_lifetime_sales,
           s.quantity AS total_quantity,
           s.total_products,
           CASE WHEN s.customer_key IS NULL THEN NULL
                WHEN date_diff('month', s.first_order, s.last_order) >= 12 AND s.sales > 5000
                THEN 'VIP' ELSE 'Regular' END AS customer_range,
           (s.sales // nullif(g.groups, 0))::BIGINT AS average_order_value,
           date_diff('month', s.first_order, DATE '2014-01-28') AS spend_months
    FROM dim_customers c
    LEFT JOIN per_customer s ON s.customer_key = c.customer_key
    LEFT JOIN order_groups g ON g.customer_key = c.customer_key
)
SELECT customer_key, customer_id, customer_full_name, age_in_years,
       CASE WHEN age_in_years < 20 THEN 'Below 20'
            WHEN age_in_years BETWEEN 20 AND 29 THEN '20-29'
            WHEN age_in_years BETWEEN 30 AND 39 THEN '30-39'
            WHEN age_in_years BETWEEN 40 AND 49 THEN '40-49'
            ELSE '50 and Above' END AS age_segment,
       total_orders, date_of_last_order, customer_lifespan, recency,
       total_lifetime_sales, total_quantity, total_products, customer_range,
       average_order_value,
       (sign(total_lifetime_sales) * sign(spend_months)
        * ((200 * abs(total_lifetime_sales)::HUGEINT + abs(spend_months))
           // nullif(2 * abs(spend_months), 0)))::DOUBLE / 100 AS average_monthly_spend
FROM assembled
