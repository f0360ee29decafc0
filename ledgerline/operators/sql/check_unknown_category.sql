, probe AS (
    SELECT prd_id, prd_key, replace(substr(prd_key, 1, 5), '-', '_') AS cat_id, prd_nm,
           prd_cost, prd_line, prd_start_dt, prd_end_dt
    FROM crm_prd_info
)
SELECT * FROM probe p
WHERE p.cat_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM erp_px_cat_g1v2 g
                  WHERE upper(rtrim(g.id)) = upper(rtrim(p.cat_id)))
