SELECT customer_id, order_date, day_sales, (
           sum(day_sales) OVER (PARTITION BY customer_id ORDER BY order_date
                                RANGE BETWEEN INTERVAL 364 DAYS PRECEDING AND CURRENT ROW))::BIGINT AS trailing_sales
FROM (
    SELECT sls_cust_id AS customer_id, sls_order_dt AS order_date, coalesce(sum(sls_sales), 0)::BIGINT AS day_sales
    FROM silver_sales
    WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL
    GROUP BY ALL) days
