, monthly AS (
    SELECT date_trunc('month', order_date)::DATE AS month_year_combo,
           sum(sales_amount)::BIGINT AS total_sales
    FROM fact_sales
    WHERE order_date IS NOT NULL
    GROUP BY 1
)
SELECT month_year_combo, total_sales,
       sum(total_sales) OVER (ORDER BY month_year_combo
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS running_total,
       sum(total_sales) OVER (PARTITION BY month_year_combo ORDER BY month_year_combo
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS yearly_running_total,
       CASE WHEN month(month_year_combo) = 1 THEN 'YRT_Satrts_Here' ELSE '' END AS check_point
FROM monthly
ORDER BY month_year_combo
