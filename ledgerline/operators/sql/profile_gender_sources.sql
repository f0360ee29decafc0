SELECT DISTINCT cst_gndr, gen,
       CASE WHEN cst_gndr <> 'N/A' THEN cst_gndr ELSE coalesce(gen, 'N/A') END AS new_gen
FROM customer_rows
