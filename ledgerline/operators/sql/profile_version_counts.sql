SELECT DISTINCT cat_id, count(*) AS version_count
FROM silver_products
GROUP BY cat_id, prd_key
