-- Silver and gold tables of the warehouse, stated plainly in DuckDB SQL over
-- the six raw tables.  Each query's reference SQL continues this WITH list.
WITH
silver_customers AS (
    SELECT cst_id::BIGINT AS cst_id,
           cst_key,
           trim(cst_firstname) AS cst_firstname,
           trim(cst_lastname) AS cst_lastname,
           CASE upper(trim(cst_marital_status))
               WHEN 'S' THEN 'Single' WHEN 'F' THEN 'Married' ELSE 'N/A' END AS cst_marital_status,
           CASE upper(trim(cst_gndr))
               WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE 'N/A' END AS cst_gndr,
           cst_create_date
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY cst_id
            ORDER BY cst_create_date DESC NULLS LAST, cst_key NULLS FIRST,
                     cst_firstname NULLS FIRST, cst_lastname NULLS FIRST,
                     cst_marital_status NULLS FIRST, cst_gndr NULLS FIRST) AS rn
        FROM crm_cust_info
        WHERE cst_id IS NOT NULL) ranked
    WHERE rn = 1
),
silver_products AS (
    SELECT prd_id::BIGINT AS prd_id,
           replace(substr(raw_key, 1, 5), '-', '_') AS cat_id,
           substr(raw_key, 7) AS prd_key,
           prd_nm,
           coalesce(prd_cost, 0)::BIGINT AS prd_cost,
           CASE upper(trim(prd_line))
               WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' WHEN 'S' THEN 'Other Sales'
               WHEN 'T' THEN 'Touring' ELSE 'N/A' END AS prd_line,
           start_day AS prd_start_dt,
           (lead(start_day) OVER (
               PARTITION BY raw_key
               ORDER BY start_day NULLS FIRST, prd_id NULLS FIRST, prd_nm NULLS FIRST,
                        prd_cost NULLS FIRST, prd_line NULLS FIRST, prd_end_dt NULLS FIRST)
            - INTERVAL 1 DAY)::DATE AS prd_end_dt
    FROM (SELECT *, prd_key AS raw_key, prd_start_dt::DATE AS start_day FROM crm_prd_info) p
),
silver_sales AS (
    SELECT sls_ord_num,
           sls_prd_key,
           sls_cust_id::BIGINT AS sls_cust_id,
           CASE WHEN sls_order_dt > 0 AND length(sls_order_dt::VARCHAR) = 8
                THEN try_strptime(sls_order_dt::VARCHAR, '%Y%m%d')::DATE END AS sls_order_dt,
           CASE WHEN sls_ship_dt > 0 AND length(sls_ship_dt::VARCHAR) = 8
                THEN try_strptime(sls_ship_dt::VARCHAR, '%Y%m%d')::DATE END AS sls_ship_dt,
           CASE WHEN sls_due_dt > 0 AND length(sls_due_dt::VARCHAR) = 8
                THEN try_strptime(sls_due_dt::VARCHAR, '%Y%m%d')::DATE END AS sls_due_dt,
           CASE WHEN sls_sales IS NULL OR sls_sales <= 0
                     OR sls_sales::BIGINT <> sls_quantity::BIGINT * abs(sls_price::BIGINT)
                THEN sls_quantity::BIGINT * abs(sls_price::BIGINT)
                ELSE sls_sales::BIGINT END AS sls_sales,
           sls_quantity::INTEGER AS sls_quantity,
           CASE WHEN sls_price IS NULL OR sls_price <= 0
                THEN (sls_sales::BIGINT // nullif(sls_quantity, 0))::BIGINT
                ELSE sls_price::BIGINT END AS sls_price
    FROM crm_sales_details
),
silver_demographics AS (
    SELECT CASE WHEN upper(cid) LIKE 'NAS%' THEN substr(cid, 4) ELSE cid END AS cid,
           CASE WHEN bdate > current_date THEN NULL ELSE bdate END AS bdate,
           CASE upper(trim(gen))
               WHEN 'F' THEN 'Female' WHEN 'FEMALE' THEN 'Female'
               WHEN 'M' THEN 'Male' WHEN 'MALE' THEN 'Male' ELSE 'N/A' END AS gen
    FROM erp_cust_az12
),
silver_locations AS (
    SELECT replace(cid, '-', '') AS cid,
           CASE WHEN trim(cntry) IS NULL OR trim(cntry) = '' THEN 'N/A'
                WHEN upper(trim(cntry)) = 'DE' THEN 'Germany'
                WHEN upper(trim(cntry)) IN ('US', 'USA') THEN 'United States'
                ELSE trim(cntry) END AS cntry
    FROM erp_loc_a101
),
silver_categories AS (
    SELECT id, cat, subcat, maintenance FROM erp_px_cat_g1v2
),
customer_rows AS (
    SELECT c.*, d.bdate, d.gen, l.cntry
    FROM silver_customers c
    LEFT JOIN silver_demographics d ON upper(rtrim(c.cst_key)) = upper(rtrim(d.cid))
    LEFT JOIN silver_locations l ON upper(rtrim(c.cst_key)) = upper(rtrim(l.cid))
),
dim_customers AS (
    SELECT row_number() OVER (
               ORDER BY customer_id NULLS FIRST, customer_number NULLS FIRST,
                        first_name NULLS FIRST, last_name NULLS FIRST,
                        marital_status NULLS FIRST, create_date NULLS FIRST,
                        gender NULLS FIRST, birthdate NULLS FIRST, country NULLS FIRST
           )::BIGINT AS customer_key,
           customer_id, customer_number, first_name, last_name, country, marital_status,
           gender, birthdate, create_date
    FROM (
        SELECT cst_id AS customer_id, cst_key AS customer_number, cst_firstname AS first_name,
               cst_lastname AS last_name, cntry AS country, cst_marital_status AS marital_status,
               CASE WHEN cst_gndr <> 'N/A' THEN cst_gndr ELSE coalesce(gen, 'N/A') END AS gender,
               bdate AS birthdate, cst_create_date AS create_date
        FROM customer_rows) r
),
current_products AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY cat_id, prd_key
            ORDER BY prd_start_dt DESC NULLS LAST, prd_id DESC NULLS LAST,
                     prd_nm DESC NULLS LAST, prd_cost DESC NULLS LAST,
                     prd_line DESC NULLS LAST, prd_end_dt DESC NULLS LAST) AS rn
        FROM silver_products) v
    WHERE rn = 1
),
product_rows AS (
    SELECT p.*, g.cat, g.subcat, g.maintenance
    FROM current_products p
    LEFT JOIN silver_categories g ON g.id = p.cat_id
),
dim_products AS (
    SELECT row_number() OVER (
               ORDER BY start_date NULLS FIRST, product_number NULLS FIRST,
                        product_id NULLS FIRST, product_name NULLS FIRST,
                        category_id NULLS FIRST, category NULLS FIRST, subcategory NULLS FIRST,
                        maintenance NULLS FIRST, cost NULLS FIRST, product_line NULLS FIRST
           )::BIGINT AS product_key,
           product_id, product_number, product_name, category_id, category, subcategory,
           maintenance, cost, product_line, start_date
    FROM (
        SELECT prd_id AS product_id, prd_key AS product_number, prd_nm AS product_name,
               cat_id AS category_id, cat AS category, subcat AS subcategory, maintenance,
               prd_cost AS cost, prd_line AS product_line, prd_start_dt AS start_date
        FROM product_rows) r
),
fact_sales AS (
    SELECT s.sls_ord_num AS order_number, p.product_key, c.customer_key,
           s.sls_order_dt AS order_date, s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date,
           s.sls_sales AS sales_amount, s.sls_quantity AS quantity, s.sls_price AS price
    FROM silver_sales s
    LEFT JOIN dim_products p ON upper(rtrim(p.product_number)) = upper(rtrim(s.sls_prd_key))
    LEFT JOIN dim_customers c ON c.customer_id = s.sls_cust_id
)
