SELECT cst_id, count(*) AS duplicate_count
FROM customer_rows
GROUP BY cst_id
HAVING count(*) > 1
