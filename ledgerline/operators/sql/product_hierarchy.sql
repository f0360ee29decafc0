SELECT DISTINCT category, subcategory, product_name
FROM dim_products
ORDER BY category NULLS FIRST, subcategory NULLS FIRST, product_name NULLS FIRST
