-- Lines and distinct orders per clock hour of order time.
SELECT date_trunc('hour', order_time) AS window_start,
       CAST(COUNT(*) AS BIGINT) AS pizzas_ordered,
       CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders
FROM customer_orders GROUP BY 1
