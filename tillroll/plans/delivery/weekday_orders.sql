-- Distinct orders per weekday name padded to nine characters.
SELECT rpad(dayname(order_time), 9, ' ') AS order_day, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders_placed
FROM customer_orders GROUP BY 1
