, high_value AS (
    SELECT customer_key, sum(sales_amount) AS total_customer_sales,
           date_diff('day', max(order_date), DATE '2014-02-01')::INTEGER AS days_since_last_order
    FROM fact_sales
    WHERE customer_key IS NOT NULL
    GROUP BY customer_key
    HAVING sum(sales_amount) >= 4000
),
per_product AS (
    SELECT f.customer_key, f.product_key, sum(f.sales_amount) AS product_sales
    FROM fact_sales f
    JOIN high_value h ON f.customer_key = h.customer_key
    GROUP BY f.customer_key, f.product_key
),
shares AS (
    SELECT p.customer_key, p.product_key,
           (sign(p.product_sales) * sign(h.total_customer_sales)
            * ((200 * abs(p.product_sales)::HUGEINT * 100 + abs(h.total_customer_sales))
               // nullif(2 * abs(h.total_customer_sales)::HUGEINT, 0)))::DOUBLE / 100
               AS product_sale_percentage
    FROM per_product p
    JOIN high_value h ON p.customer_key = h.customer_key
),
favourite AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_key
                                     ORDER BY product_sale_percentage DESC NULLS LAST,
                                              product_key NULLS FIRST) AS rn
        FROM shares) r
    WHERE rn = 1
),
orders AS (
    SELECT DISTINCT f.customer_key, f.order_number, f.order_date
    FROM fact_sales f
    JOIN high_value h ON f.customer_key = h.customer_key
),
gaps AS (
    SELECT customer_key,
           date_diff('day', order_date,
                     lead(order_date) OVER (PARTITION BY customer_key
                                            ORDER BY order_date NULLS LAST, order_number)) AS gap
    FROM orders
),
cadence AS (
    SELECT customer_key,
           (sign(coalesce(sum(gap), 0)) * sign(count(*) - 1)
            * ((200 * abs(coalesce(sum(gap), 0))::HUGEINT + abs(count(*) - 1))
               // nullif(2 * abs(count(*) - 1), 0)))::DOUBLE / 100 AS average_order_duration
    FROM gaps
    GROUP BY customer_key
),
assembled AS (
    SELECT h.customer_key,
           concat(c.first_name, ' ', c.last_name) AS customer_name,
           fav.product_key,
           p.product_name AS customer_fav_product,
           fav.product_sale_percentage,
           h.days_since_last_order,
           cad.average_order_duration,
           CASE WHEN cad.average_order_duration <> 0
                THEN floor((h.days_since_last_order - cad.average_order_duration)
                           / cad.average_order_duration * 100)::BIGINT END AS gone_past_aod
    FROM high_value h
    JOIN dim_customers c ON c.customer_key = h.customer_key
    JOIN favourite fav ON fav.customer_key = h.customer_key
    JOIN dim_products p ON p.product_key = fav.product_key
    JOIN cadence cad ON cad.customer_key = h.customer_key
)
SELECT *,
       CASE WHEN gone_past_aod BETWEEN -10000 AND 10 THEN 'Active/Loyal'
            WHEN gone_past_aod BETWEEN 11 AND 25 THEN 'Healthy'
            WHEN gone_past_aod BETWEEN 26 AND 60 THEN 'At Risk'
            WHEN gone_past_aod BETWEEN 61 AND 150 THEN 'Lapsed'
            ELSE 'Churned' END AS customer_health_status
FROM assembled
ORDER BY gone_past_aod DESC NULLS LAST
