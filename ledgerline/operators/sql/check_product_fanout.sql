SELECT prd_key, count(*) AS row_count
FROM product_rows
GROUP BY prd_key
HAVING count(*) > 1
