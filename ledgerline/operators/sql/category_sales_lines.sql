SELECT f.order_number, f.product_key, f.customer_key, f.order_date, f.shipping_date,
       f.due_date, f.sales_amount, f.quantity, f.price,
       p.product_id, p.product_number, p.product_name, p.category_id, p.category,
       p.subcategory, p.maintenance, p.cost, p.product_line, p.start_date
FROM fact_sales f
JOIN dim_products p ON f.product_key = p.product_key
WHERE p.category = 'Components'
