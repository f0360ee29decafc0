SELECT customer_health_status, count(*) AS customers,
       round(100 * count(*) / sum(count(*)) OVER (), 2)::DOUBLE AS customer_share
FROM ({customer_health})
GROUP BY customer_health_status
