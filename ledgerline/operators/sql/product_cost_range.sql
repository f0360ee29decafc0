SELECT max(cost) AS maximum_product_cost, min(cost) AS minimum_product_cost FROM dim_products
