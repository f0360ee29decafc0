SELECT * FROM (
    SELECT row_number() OVER (ORDER BY revenue_generated DESC NULLS LAST,
                                       product_name NULLS FIRST)::INTEGER AS product_ranking,
           product_name, revenue_generated
    FROM (SELECT p.product_name, sum(f.sales_amount)::BIGINT AS revenue_generated
          FROM fact_sales f
          LEFT JOIN dim_products p ON f.product_key = p.product_key
          GROUP BY p.product_name) by_name) ranked
WHERE product_ranking <= 5
ORDER BY product_ranking
