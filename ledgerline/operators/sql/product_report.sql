, per_product AS (
    SELECT product_key,
           sum(sales_amount)::BIGINT AS total_sales,
           sum(quantity)::BIGINT AS total_quantity,
           count(DISTINCT customer_key) AS total_customers,
           count(DISTINCT order_number) AS orders,
           min(order_date) AS first_sale,
           max(order_date) AS last_sales_date
    FROM fact_sales
    WHERE order_date IS NOT NULL
    GROUP BY product_key
),
assembled AS (
    SELECT s.product_key, p.product_name, p.category, p.subcategory, p.cost AS average_cost,
           s.total_sales, s.total_quantity, s.total_customers, s.orders, s.last_sales_date,
           date_diff('month', s.first_sale, DATE '2014-01-28')::INTEGER AS lifespan,
           date_diff('month', s.last_sales_date, DATE '2014-01-28')::INTEGER AS recency
    FROM per_product s
    LEFT JOIN dim_products p ON s.product_key = p.product_key
)
SELECT product_key, product_name, category, subcategory, average_cost, total_sales,
       CASE WHEN total_sales > 50000 THEN 'High Performer'
            WHEN total_sales > 10000 THEN 'Mid Performer'
            ELSE 'Low Performer' END AS product_segment,
       total_quantity, total_customers, last_sales_date, lifespan, recency,
       (sign(total_sales) * sign(total_quantity)
        * ((200 * abs(total_sales)::HUGEINT + abs(total_quantity))
           // nullif(2 * abs(total_quantity), 0)))::DOUBLE / 100 AS average_selling_price,
       (sign(total_sales) * sign(orders)
        * ((200 * abs(total_sales)::HUGEINT + abs(orders))
           // nullif(2 * abs(orders), 0)))::DOUBLE / 100 AS average_order_revenue,
       (sign(total_sales) * sign(lifespan)
        * ((200 * abs(total_sales)::HUGEINT + abs(lifespan))
           // nullif(2 * abs(lifespan), 0)))::DOUBLE / 100 AS average_monthly_revenue
FROM assembled
