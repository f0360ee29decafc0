SELECT * FROM (
    SELECT customer_key,
           count(DISTINCT order_number) AS number_of_orders,
           row_number() OVER (ORDER BY count(DISTINCT order_number),
                                       customer_key NULLS FIRST)::INTEGER AS order_based_ranking
    FROM fact_sales
    GROUP BY customer_key) ranked
WHERE order_based_ranking <= 3
ORDER BY order_based_ranking
