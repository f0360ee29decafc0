, high_value AS (
    SELECT customer_key
    FROM fact_sales
    WHERE customer_key IS NOT NULL
    GROUP BY customer_key
    HAVING sum(sales_amount) >= 4000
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
per_customer AS (
    SELECT customer_key, coalesce(sum(gap), 0) AS days, count(*) AS n
    FROM gaps
    GROUP BY customer_key
)
SELECT customer_key,
       (sign(days) * sign(n - 1)
        * ((200 * abs(days)::HUGEINT + abs(n - 1)) // nullif(2 * abs(n - 1), 0)))::DOUBLE / 100
           AS average_order_duration
FROM per_customer
