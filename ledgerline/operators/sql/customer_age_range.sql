SELECT min(birthdate) AS oldest_birthdate,
       min(year(current_date) - year(birthdate))::INTEGER AS youngest_customer_age,
       max(birthdate) AS youngest_birthdate,
       max(year(current_date) - year(birthdate))::INTEGER AS oldest_customer_age
FROM dim_customers
