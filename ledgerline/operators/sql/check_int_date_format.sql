, dates AS (
    SELECT 'sls_order_dt' AS date_column, sls_order_dt AS value FROM crm_sales_details
    UNION ALL
    SELECT 'sls_ship_dt', sls_ship_dt FROM crm_sales_details
    UNION ALL
    SELECT 'sls_due_dt', sls_due_dt FROM crm_sales_details
)
SELECT date_column, nullif(value, 0)::INTEGER AS bad_value
FROM dates
WHERE value <= 0 OR length(value::VARCHAR) <> 8
