, high_value AS (
    SELECT customer_key, sum(sales_amount) AS total_customer_sales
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
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY customer_key
                                 ORDER BY product_sale_percentage DESC NULLS LAST,
                                          product_key NULLS FIRST) AS rn
    FROM shares
)
SELECT customer_key, product_key, product_sale_percentage FROM ranked WHERE rn = 1
