SELECT * FROM crm_prd_info WHERE prd_nm LIKE ' %'
