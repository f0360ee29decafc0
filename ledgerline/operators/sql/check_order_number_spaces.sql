SELECT * FROM crm_sales_details WHERE sls_ord_num LIKE ' %'
