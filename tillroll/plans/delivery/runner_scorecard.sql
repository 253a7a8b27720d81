-- One row per runner in the runner list or the order rows.
WITH r AS (SELECT DISTINCT * FROM runner_orders),
roster AS (SELECT runner_id FROM runners UNION SELECT runner_id FROM r WHERE runner_id IS NOT NULL),
st AS (
  SELECT runner_id, COUNT(*) AS t,
         COUNT(*) FILTER (WHERE cancellation IS NULL OR cancellation IN ('', 'null')) AS k,
         COUNT(*) FILTER (WHERE pickup_time IS NOT NULL AND pickup_time <> 'null') AS p
  FROM r GROUP BY runner_id
),
o AS (SELECT order_id, MIN(order_time) AS ot FROM customer_orders GROUP BY order_id),
pk AS (
  SELECT r.runner_id,
         SUM(epoch_us(try_strptime(r.pickup_time, '%Y-%m-%d %H:%M:%S')) - epoch_us(o.ot)) AS us,
         COUNT(try_strptime(r.pickup_time, '%Y-%m-%d %H:%M:%S')) AS c
  FROM r JOIN o ON r.order_id = o.order_id
  WHERE r.pickup_time IS NOT NULL AND r.pickup_time <> 'null'
  GROUP BY r.runner_id
),
ra AS (
  SELECT r.runner_id, COUNT(DISTINCT rr.order_id) AS ro,
         CAST(SUM(rr.rating) AS DOUBLE) / CAST(COUNT(rr.rating) AS DOUBLE) AS ar
  FROM runner_ratings rr JOIN r ON rr.order_id = r.order_id
  WHERE rr.rating BETWEEN 1 AND 5
  GROUP BY r.runner_id
)
SELECT roster.runner_id,
       CAST(COALESCE(st.t, 0) AS BIGINT) AS total_orders,
       CAST(CAST(CASE WHEN st.t > 0 THEN (20000 * st.k + st.t) // (2 * st.t) END AS DOUBLE) / 100 AS DECIMAL(20,2)) AS success_percentage,
       CAST(COALESCE(st.p, 0) AS BIGINT) AS picked_up_orders,
       CAST(pk.us AS DOUBLE) / (CAST(pk.c AS DOUBLE) * 60000000.0) AS avg_pickup_minutes,
       CAST(COALESCE(ra.ro, 0) AS BIGINT) AS rated_orders,
       ra.ar AS avg_rating
FROM roster
LEFT JOIN st ON roster.runner_id = st.runner_id
LEFT JOIN pk ON roster.runner_id = pk.runner_id
LEFT JOIN ra ON roster.runner_id = ra.runner_id
