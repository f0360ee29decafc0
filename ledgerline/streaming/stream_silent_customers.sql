, order_days AS (
    SELECT DISTINCT sls_cust_id AS customer_id, try_strptime(sls_order_dt::VARCHAR, '%Y%m%d')::DATE AS day
    FROM crm_web_sales
    WHERE sls_cust_id IS NOT NULL AND sls_order_dt > 0 AND length(sls_order_dt::VARCHAR) = 8
      AND try_strptime(sls_order_dt::VARCHAR, '%Y%m%d') IS NOT NULL
), returns AS (
    SELECT *, lead(day) OVER (PARTITION BY customer_id ORDER BY day) AS returned
    FROM order_days
)
SELECT customer_id, day AS last_order_date, day + 90 AS alert_date, returned AS returned_date
FROM returns
WHERE day + 90 <= (SELECT max(day) FROM order_days) AND (returned IS NULL OR returned > day + 90)
