, items AS (
    SELECT DISTINCT sls_ord_num AS order_number, upper(rtrim(sls_prd_key)) AS product
    FROM crm_sales_details
    WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL
),
orders AS (
    SELECT product, count(*) AS orders FROM items GROUP BY product
),
pairs AS (
    SELECT a.product AS product_a, b.product AS product_b, count(*) AS orders_together
    FROM items a JOIN items b ON a.order_number = b.order_number AND a.product < b.product
    GROUP BY 1, 2
)
SELECT product_a, product_b, orders_together, a.orders AS orders_a, b.orders AS orders_b,
       orders_together::DOUBLE * (SELECT count(DISTINCT order_number) FROM items)
           / (a.orders::DOUBLE * b.orders) AS lift
FROM pairs
JOIN orders a ON a.product = product_a
JOIN orders b ON b.product = product_b
