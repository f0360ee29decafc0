SELECT 'customer_key' AS column_name, 1 AS ordinal_position, 'bigint' AS data_type, count(*) FILTER (WHERE customer_key IS NULL) AS null_count FROM dim_customers
UNION ALL SELECT 'customer_id', 2, 'bigint', count(*) FILTER (WHERE customer_id IS NULL) FROM dim_customers
UNION ALL SELECT 'customer_number', 3, 'string', count(*) FILTER (WHERE customer_number IS NULL) FROM dim_customers
UNION ALL SELECT 'first_name', 4, 'string', count(*) FILTER (WHERE first_name IS NULL) FROM dim_customers
UNION ALL SELECT 'last_name', 5, 'string', count(*) FILTER (WHERE last_name IS NULL) FROM dim_customers
UNION ALL SELECT 'country', 6, 'string', count(*) FILTER (WHERE country IS NULL) FROM dim_customers
UNION ALL SELECT 'marital_status', 7, 'string', count(*) FILTER (WHERE marital_status IS NULL) FROM dim_customers
UNION ALL SELECT 'gender', 8, 'string', count(*) FILTER (WHERE gender IS NULL) FROM dim_customers
UNION ALL SELECT 'birthdate', 9, 'date', count(*) FILTER (WHERE birthdate IS NULL) FROM dim_customers
UNION ALL SELECT 'create_date', 10, 'date', count(*) FILTER (WHERE create_date IS NULL) FROM dim_customers
