-- Mean minutes to pickup per runner, each picked-up order with lines once.
WITH r AS (
  SELECT DISTINCT order_id, runner_id, try_strptime(pickup_time, '%Y-%m-%d %H:%M:%S') AS pickup_at
  FROM runner_orders WHERE pickup_time IS NOT NULL AND pickup_time <> 'null'
),
o AS (SELECT order_id, MIN(order_time) AS order_time FROM customer_orders GROUP BY order_id)
SELECT r.runner_id,
       CAST(SUM(epoch_us(r.pickup_at) - epoch_us(o.order_time)) AS DOUBLE)
         / (CAST(COUNT(r.pickup_at) AS DOUBLE) * 60000000.0) AS avg_pickup_time
FROM o JOIN r ON o.order_id = r.order_id
GROUP BY r.runner_id
