, versions AS (
    SELECT DISTINCT prd_id, prd_key, prd_start_dt::DATE AS begins, prd_end_dt::DATE AS ends,
           coalesce(prd_end_dt::DATE, DATE '9999-12-31') AS last_day, prd_end_dt IS NULL AS is_open
    FROM crm_prd_info
    WHERE prd_key IS NOT NULL AND prd_start_dt IS NOT NULL
      AND (prd_end_dt IS NULL OR prd_end_dt::DATE >= prd_start_dt::DATE)
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY prd_key ORDER BY begins, is_open, ends, prd_id NULLS FIRST) AS place
    FROM versions
)
SELECT a.prd_key, a.prd_id AS first_prd_id, a.begins AS first_start, a.ends AS first_end,
       b.prd_id AS second_prd_id, b.begins AS second_start, b.ends AS second_end,
       CASE WHEN a.ends IS NOT NULL OR b.ends IS NOT NULL
            THEN (least(a.last_day, b.last_day) - b.begins + 1)::BIGINT END AS overlap_days
FROM numbered a
JOIN numbered b ON b.prd_key = a.prd_key AND b.place > a.place AND b.begins <= a.last_day
