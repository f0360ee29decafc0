, counts AS (
    SELECT 'check_primary_key' AS check_name, count(*) AS violations FROM (
        SELECT prd_id FROM silver_products GROUP BY prd_id
        HAVING count(*) > 1 OR prd_id IS NULL) q
    UNION ALL
    SELECT 'check_whitespace', count(*) FROM crm_prd_info WHERE prd_nm LIKE ' %'
    UNION ALL
    SELECT 'check_non_negative', count(*) FROM silver_products WHERE prd_cost IS NULL OR prd_cost < 0
    UNION ALL
    SELECT 'check_validity_order', count(*) FROM silver_products WHERE prd_end_dt < prd_start_dt
    UNION ALL
    SELECT 'check_unknown_category', count(*) FROM crm_prd_info p
    WHERE replace(substr(p.prd_key, 1, 5), '-', '_') IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM erp_px_cat_g1v2 g WHERE upper(rtrim(g.id))
                      = upper(rtrim(replace(substr(p.prd_key, 1, 5), '-', '_'))))
    UNION ALL
    SELECT 'check_unsold_products', count(*) FROM crm_prd_info p
    WHERE substr(p.prd_key, 7) IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM crm_sales_details s
                      WHERE upper(rtrim(s.sls_prd_key)) = upper(rtrim(substr(p.prd_key, 7))))
    UNION ALL
    SELECT 'check_sales_product', count(*) FROM crm_sales_details s
    WHERE s.sls_prd_key IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM silver_products p
                      WHERE upper(rtrim(p.prd_key)) = upper(rtrim(s.sls_prd_key)))
    UNION ALL
    SELECT 'check_sales_customer', count(*) FROM crm_sales_details s
    WHERE s.sls_cust_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM silver_customers c WHERE c.cst_id = s.sls_cust_id)
    UNION ALL
    SELECT 'check_int_date_format',
           (SELECT count(*) FROM crm_sales_details WHERE sls_order_dt <= 0 OR length(sls_order_dt::VARCHAR) <> 8)
         + (SELECT count(*) FROM crm_sales_details WHERE sls_ship_dt <= 0 OR length(sls_ship_dt::VARCHAR) <> 8)
         + (SELECT count(*) FROM crm_sales_details WHERE sls_due_dt <= 0 OR length(sls_due_dt::VARCHAR) <> 8)
    UNION ALL
    SELECT 'check_int_date_range',
           (SELECT count(*) FROM crm_sales_details WHERE sls_order_dt NOT BETWEEN 19900612 AND 20261015)
         + (SELECT count(*) FROM crm_sales_details WHERE sls_ship_dt NOT BETWEEN 19900612 AND 20261015)
         + (SELECT count(*) FROM crm_sales_details WHERE sls_due_dt NOT BETWEEN 19900612 AND 20261015)
    UNION ALL
    SELECT 'check_order_sequence', count(*) FROM silver_sales
    WHERE sls_order_dt >= sls_ship_dt OR sls_order_dt >= sls_due_dt
    UNION ALL
    SELECT 'check_sales_consistency', count(*) FROM (
        SELECT DISTINCT sls_sales, sls_quantity, sls_price FROM crm_sales_details
        WHERE sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL
           OR sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0
           OR sls_sales::BIGINT <> sls_quantity::BIGINT * sls_price::BIGINT) q
    UNION ALL
    SELECT 'check_demographics_customer', count(*) FROM erp_cust_az12 d
    WHERE d.cid IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM silver_customers c WHERE upper(rtrim(c.cst_key))
                      = upper(rtrim(CASE WHEN upper(d.cid) LIKE 'NAS%' THEN substr(d.cid, 4) ELSE d.cid END)))
    UNION ALL
    SELECT 'check_birthdate_range', count(*) FROM erp_cust_az12
    WHERE bdate < DATE '1926-01-01' OR bdate > current_date
    UNION ALL
    SELECT 'check_customer_fanout', count(*) FROM (
        SELECT cst_id FROM customer_rows GROUP BY cst_id HAVING count(*) > 1) q
    UNION ALL
    SELECT 'check_product_fanout', count(*) FROM (
        SELECT prd_key FROM product_rows GROUP BY prd_key HAVING count(*) > 1) q
    UNION ALL
    SELECT 'check_fact_integrity', count(*) FROM fact_sales f
    WHERE f.customer_key IS NULL OR f.product_key IS NULL
       OR NOT EXISTS (SELECT 1 FROM dim_customers c WHERE c.customer_key = f.customer_key)
       OR NOT EXISTS (SELECT 1 FROM dim_products p WHERE p.product_key = f.product_key)
)
SELECT check_name, violations::BIGINT AS violations, violations = 0 AS passed FROM counts
