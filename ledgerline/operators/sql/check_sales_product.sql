SELECT * FROM crm_sales_details s
WHERE s.sls_prd_key IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM silver_products p
                  WHERE upper(rtrim(p.prd_key)) = upper(rtrim(s.sls_prd_key)))
