SELECT DISTINCT 'prd_line' AS column_name, prd_line AS value FROM silver_products
UNION ALL
SELECT DISTINCT 'gen', gen FROM erp_cust_az12
