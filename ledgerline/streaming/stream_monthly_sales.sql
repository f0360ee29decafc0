SELECT date_trunc('month', sls_order_dt)::DATE AS order_month,
       sum(sls_sales)::BIGINT AS total_sales,
       sum(sls_quantity)::BIGINT AS total_quantity,
       count(*) AS order_lines
FROM silver_sales
WHERE sls_order_dt IS NOT NULL
GROUP BY 1
