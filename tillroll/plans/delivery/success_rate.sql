-- Percentage of each runner's distinct rows not cancelled (NULL, '' or 'null').
WITH s AS (
  SELECT runner_id,
         COUNT(*) FILTER (WHERE cancellation IS NULL OR cancellation IN ('', 'null')) AS k,
         COUNT(*) AS t
  FROM (SELECT DISTINCT * FROM runner_orders) r GROUP BY runner_id
)
SELECT runner_id, CAST(CAST((20000 * k + t) // (2 * t) AS DOUBLE) / 100 AS DECIMAL(20,2)) AS success_percentage
FROM s
