-- Lines per hour of the day.
SELECT CAST(EXTRACT(HOUR FROM order_time) AS INTEGER) AS order_hour, CAST(COUNT(*) AS BIGINT) AS pizzas_ordered
FROM customer_orders GROUP BY 1 ORDER BY 1
