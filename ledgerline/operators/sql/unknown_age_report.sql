SELECT * REPLACE (CASE WHEN age_in_years IS NULL THEN 'N/A' ELSE age_segment END AS age_segment)
FROM ({customer_report})
