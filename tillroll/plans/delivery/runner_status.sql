-- Distinct runner rows and not-cancelled rows per runner, with the success percentage.
WITH s AS (
  SELECT runner_id, COUNT(*) AS t,
         COUNT(*) FILTER (WHERE cancellation IS NULL OR cancellation IN ('', 'null')) AS k
  FROM (SELECT DISTINCT * FROM runner_orders) r GROUP BY runner_id
)
SELECT runner_id, CAST(t AS BIGINT) AS total_orders, CAST(k AS BIGINT) AS not_cancelled_orders,
       CAST(CAST((20000 * k + t) // (2 * t) AS DOUBLE) / 100 AS DECIMAL(20,2)) AS success_percentage
FROM s
