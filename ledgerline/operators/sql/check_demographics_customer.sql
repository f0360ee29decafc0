, probe AS (
    SELECT CASE WHEN upper(cid) LIKE 'NAS%' THEN substr(cid, 4) ELSE cid END AS cid, bdate, gen
    FROM erp_cust_az12
)
SELECT * FROM probe p
WHERE p.cid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM silver_customers c
                  WHERE upper(rtrim(c.cst_key)) = upper(rtrim(p.cid)))
