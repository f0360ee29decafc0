SELECT count(product_key) AS total_products, count(DISTINCT product_key) AS distinct_products
FROM dim_products
