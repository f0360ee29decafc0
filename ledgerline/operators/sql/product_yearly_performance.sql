, yearly AS (
    SELECT year(f.order_date)::INTEGER AS order_year, p.product_name,
           sum(f.sales_amount)::BIGINT AS current_sales
    FROM fact_sales f
    LEFT JOIN dim_products p ON f.product_key = p.product_key
    WHERE f.order_date IS NOT NULL
    GROUP BY 1, 2
),
windowed AS (
    SELECT *,
           (sum(current_sales) OVER (PARTITION BY product_name)
            // nullif(count(current_sales) OVER (PARTITION BY product_name), 0))::BIGINT AS avg_sales,
           lag(current_sales) OVER (PARTITION BY product_name ORDER BY order_year) AS previous_year_sales
    FROM yearly
)
SELECT order_year, product_name, current_sales, avg_sales,
       current_sales - avg_sales AS diff_avg,
       CASE WHEN current_sales - avg_sales > 0 THEN 'Above Average'
            WHEN current_sales - avg_sales < 0 THEN 'Below Average'
            ELSE 'Average' END AS change_description,
       previous_year_sales,
       current_sales - previous_year_sales AS diff_py,
       CASE WHEN current_sales - previous_year_sales > 0 THEN 'Sales Increase'
            WHEN current_sales - previous_year_sales < 0 THEN 'Sales Decrease'
            ELSE 'No Growth' END AS sales_growth_trend
FROM windowed
ORDER BY product_name NULLS FIRST, order_year
