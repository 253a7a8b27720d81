-- Mean minutes to pickup by the number of lines with a pizza, per order and order time.
WITH r AS (
  SELECT DISTINCT order_id, try_strptime(pickup_time, '%Y-%m-%d %H:%M:%S') AS pickup_at
  FROM runner_orders WHERE pickup_time IS NOT NULL AND pickup_time <> 'null'
),
o AS (
  SELECT order_id, order_time, COUNT(pizza_id) AS pizza_count
  FROM customer_orders GROUP BY order_id, order_time
)
SELECT CAST(o.pizza_count AS BIGINT) AS pizza_count,
       CAST(SUM(epoch_us(r.pickup_at) - epoch_us(o.order_time)) AS DOUBLE)
         / (CAST(COUNT(r.pickup_at) AS DOUBLE) * 60000000.0) AS avg_prep_time_minutes
FROM o JOIN r ON o.order_id = r.order_id
GROUP BY o.pizza_count
