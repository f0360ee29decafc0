SELECT (sum(price) // count(price))::BIGINT AS average_price FROM fact_sales
