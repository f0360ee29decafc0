SELECT sum(quantity)::BIGINT AS total_items_sold FROM fact_sales
