, monthly AS (
    SELECT year(order_date)::INTEGER AS year, month(order_date)::INTEGER AS month_of_year,
           sum(sales_amount)::BIGINT AS total_sales,
           count(DISTINCT customer_key) AS number_of_customers
    FROM fact_sales
    WHERE order_date IS NOT NULL
    GROUP BY 1, 2
),
with_previous AS (
    SELECT *,
           lag(total_sales) OVER (PARTITION BY month_of_year ORDER BY year) AS prev_sales,
           lag(number_of_customers) OVER (PARTITION BY month_of_year ORDER BY year) AS prev_customers
    FROM monthly
),
with_pct AS (
    SELECT *,
           (2 * abs(total_sales - prev_sales)::HUGEINT * 10000 + prev_sales)
               // nullif(2 * prev_sales, 0) AS sales_h,
           (2 * abs(number_of_customers - prev_customers)::HUGEINT * 10000 + prev_customers)
               // nullif(2 * prev_customers, 0) AS customers_h
    FROM with_previous
)
SELECT year, month_of_year, total_sales, number_of_customers,
       CASE WHEN prev_sales IS NULL OR prev_sales = 0 THEN 'N/A - No Previous Year Data'
            WHEN total_sales >= prev_sales
            THEN 'Increase By: ' || rtrim(rtrim(printf('%d.%02d', sales_h // 100, sales_h % 100), '0'), '.') || ' %'
            ELSE 'Decrease By: ' || rtrim(rtrim(printf('%d.%02d', sales_h // 100, sales_h % 100), '0'), '.') || ' %'
       END AS sales_growth_trend,
       CASE WHEN prev_customers IS NULL OR prev_customers = 0 THEN 'N/A - No Previous Year Data'
            WHEN number_of_customers >= prev_customers
            THEN 'Increase By: ' || rtrim(rtrim(printf('%d.%02d', customers_h // 100, customers_h % 100), '0'), '.') || ' %'
            ELSE 'Decrease By: ' || rtrim(rtrim(printf('%d.%02d', customers_h // 100, customers_h % 100), '0'), '.') || ' %'
       END AS customer_growth_trend
FROM with_pct
ORDER BY year, month_of_year
