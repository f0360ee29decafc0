SELECT bdate FROM erp_cust_az12
WHERE bdate < DATE '1926-01-01' OR bdate > current_date
ORDER BY bdate
