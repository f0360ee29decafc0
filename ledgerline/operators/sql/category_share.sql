, by_category AS (
    SELECT p.category, sum(f.sales_amount)::BIGINT AS total_sales
    FROM fact_sales f
    LEFT JOIN dim_products p ON f.product_key = p.product_key
    GROUP BY p.category
),
with_total AS (
    SELECT *, (sum(total_sales) OVER ())::BIGINT AS total_sales_across_categories
    FROM by_category
)
SELECT category, total_sales, total_sales_across_categories,
       (sign(total_sales) * sign(total_sales_across_categories)
        * ((200 * abs(total_sales)::HUGEINT * 100 + abs(total_sales_across_categories))
           // nullif(2 * abs(total_sales_across_categories)::HUGEINT, 0)))::DOUBLE / 100
           AS category_share_of_total
FROM with_total
ORDER BY category_share_of_total DESC NULLS LAST
