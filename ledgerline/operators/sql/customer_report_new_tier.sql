SELECT * REPLACE (CASE WHEN customer_lifespan >= 12 AND total_lifetime_sales IS NOT NULL
                             OR customer_range IS NULL
                       THEN customer_range ELSE 'New' END AS customer_range)
FROM ({customer_report})
