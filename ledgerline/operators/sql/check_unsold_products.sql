, probe AS (
    SELECT prd_id, replace(substr(prd_key, 1, 5), '-', '_') AS cat_id, substr(prd_key, 7) AS prd_key,
           prd_nm, prd_cost, prd_line, prd_start_dt, prd_end_dt
    FROM crm_prd_info
)
SELECT * FROM probe p
WHERE p.prd_key IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM crm_sales_details s
                  WHERE upper(rtrim(s.sls_prd_key)) = upper(rtrim(p.prd_key)))
