SELECT category, (sum(cost) // count(cost))::BIGINT AS average_cost
FROM dim_products
GROUP BY category
ORDER BY average_cost DESC
