SELECT prd_id, replace(substr(prd_key, 1, 5), '-', '_') AS cat_id, substr(prd_key, 7) AS prd_key,
       prd_nm, prd_cost, prd_line, prd_start_dt, prd_end_dt,
       lead(prd_start_dt) OVER (PARTITION BY prd_key
                                ORDER BY prd_start_dt NULLS FIRST, prd_id NULLS FIRST,
                                         prd_nm NULLS FIRST, prd_cost NULLS FIRST,
                                         prd_line NULLS FIRST, prd_end_dt NULLS FIRST)
           - INTERVAL 1 DAY AS prd_end_dt_test
FROM crm_prd_info
WHERE prd_key IN ('AC-HE-HL-U509-R', 'AC-HE-HL-U509')
