, numbered_lines AS (
    SELECT row_number() OVER () AS line, * FROM silver_sales WHERE sls_order_dt IS NOT NULL
),
costed AS (
    SELECT l.*, p.prd_key AS version_key, p.prd_cost,
           (SELECT min(g.cat) FROM silver_categories g
            WHERE upper(rtrim(g.id)) = upper(rtrim(p.cat_id))) AS category,
           row_number() OVER (
               PARTITION BY l.line
               ORDER BY p.prd_start_dt DESC NULLS LAST, p.prd_id DESC NULLS LAST, p.cat_id, p.prd_cost) AS choice
    FROM numbered_lines l
    LEFT JOIN silver_products p
      ON upper(rtrim(p.prd_key)) = upper(rtrim(l.sls_prd_key))
     AND p.prd_start_dt <= l.sls_order_dt
     AND (p.prd_end_dt IS NULL OR l.sls_order_dt <= p.prd_end_dt)
),
chosen AS (
    SELECT *, version_key IS NOT NULL AND sls_sales IS NOT NULL AND sls_quantity IS NOT NULL AS counts
    FROM costed WHERE choice = 1
),
yearly AS (
    SELECT year(sls_order_dt)::INTEGER AS order_year, category,
           coalesce(sum(sls_sales) FILTER (counts), 0)::BIGINT AS total_sales,
           coalesce(sum(prd_cost * sls_quantity) FILTER (counts), 0)::BIGINT AS total_cost,
           count(*) FILTER (NOT counts) AS lines_without_margin
    FROM chosen
    GROUP BY 1, 2
)
SELECT order_year, category, total_sales, total_cost, total_sales - total_cost AS margin,
       (sign(total_sales - total_cost) * sign(total_sales)
        * ((20000 * abs(total_sales - total_cost)::HUGEINT + abs(total_sales))
           // nullif(2 * abs(total_sales), 0)))::DOUBLE / 100 AS margin_percent,
       lines_without_margin
FROM yearly
