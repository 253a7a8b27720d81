-- Delivered (cancellation NULL or '') distinct runner rows per runner.
SELECT runner_id, CAST(COUNT(*) AS BIGINT) AS successful_orders
FROM (SELECT DISTINCT * FROM runner_orders) r
WHERE cancellation IS NULL OR cancellation = ''
GROUP BY runner_id
