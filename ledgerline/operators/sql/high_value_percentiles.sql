, buyers AS (
    SELECT customer_key, coalesce(sum(sales_amount), 0)::BIGINT AS total_customer_sales
    FROM fact_sales
    WHERE customer_key IS NOT NULL
    GROUP BY customer_key
),
ranked AS (
    SELECT *, rank() OVER (ORDER BY total_customer_sales) - 1 AS less, count(*) OVER () AS everyone
    FROM buyers
)
SELECT customer_key, total_customer_sales, (1 + 100 * less // everyone)::INTEGER AS spend_percentile
FROM ranked
WHERE total_customer_sales >= 4000
