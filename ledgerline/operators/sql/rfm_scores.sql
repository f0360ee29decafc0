, customers AS (
    SELECT customer_key,
           date_diff('day', max(order_date), DATE '2014-02-01')::INTEGER AS recency_days,
           count(DISTINCT order_number) AS frequency,
           coalesce(sum(sales_amount), 0)::BIGINT AS monetary
    FROM fact_sales
    WHERE customer_key IS NOT NULL
    GROUP BY customer_key
    HAVING max(order_date) IS NOT NULL
),
ranked AS (
    SELECT *,
           rank() OVER (ORDER BY recency_days DESC) - 1 AS worse_recency,
           rank() OVER (ORDER BY frequency) - 1 AS worse_frequency,
           rank() OVER (ORDER BY monetary) - 1 AS worse_monetary,
           count(*) OVER () AS n
    FROM customers
),
scored AS (
    SELECT customer_key, recency_days, frequency, monetary,
           (1 + (5 * worse_recency) // n)::INTEGER AS r_score,
           (1 + (5 * worse_frequency) // n)::INTEGER AS f_score,
           (1 + (5 * worse_monetary) // n)::INTEGER AS m_score
    FROM ranked
)
SELECT *, r_score::VARCHAR || f_score::VARCHAR || m_score::VARCHAR AS rfm_cell FROM scored
