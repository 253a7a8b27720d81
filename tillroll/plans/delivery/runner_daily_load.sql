-- Picked-up orders, pizzas and kilometres per runner and pickup day.
WITH r AS (
  SELECT DISTINCT order_id, runner_id,
         CAST(try_strptime(pickup_time, '%Y-%m-%d %H:%M:%S') AS DATE) AS pickup_date,
         TRY_CAST(NULLIF(regexp_replace(distance, '[^0-9.]', '', 'g'), '') AS DECIMAL(18,4)) AS km
  FROM runner_orders
  WHERE pickup_time IS NOT NULL AND pickup_time <> 'null'
),
n AS (SELECT order_id, COUNT(pizza_id) AS n FROM customer_orders GROUP BY order_id)
SELECT r.runner_id, r.pickup_date,
       CAST(COUNT(*) AS BIGINT) AS picked_up_orders,
       CAST(COALESCE(SUM(n.n), 0) AS BIGINT) AS pizzas,
       CAST(SUM(r.km) AS DECIMAL(38,4)) AS total_km
FROM r LEFT JOIN n ON r.order_id = n.order_id
WHERE r.pickup_date IS NOT NULL
GROUP BY r.runner_id, r.pickup_date
