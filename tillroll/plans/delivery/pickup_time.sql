-- Mean minutes to pickup per runner over picked-up orders, weighted by lines.
WITH r AS (
  SELECT DISTINCT order_id, runner_id, try_strptime(pickup_time, '%Y-%m-%d %H:%M:%S') AS pickup_at
  FROM runner_orders WHERE pickup_time IS NOT NULL AND pickup_time <> 'null'
)
SELECT r.runner_id,
       CAST(SUM(epoch_us(r.pickup_at) - epoch_us(c.order_time)) AS DOUBLE)
         / (CAST(COUNT(r.pickup_at) AS DOUBLE) * 60000000.0) AS avg_pickup_time
FROM customer_orders c JOIN r ON c.order_id = r.order_id
GROUP BY r.runner_id
