-- Lines per weekday name padded to nine characters.
SELECT rpad(dayname(order_time), 9, ' ') AS order_day, CAST(COUNT(*) AS BIGINT) AS pizzas_ordered
FROM customer_orders GROUP BY 1 ORDER BY 1
