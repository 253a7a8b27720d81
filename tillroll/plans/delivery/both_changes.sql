-- Delivered lines having both an exclusion and an extra list present.
WITH d AS (
  SELECT DISTINCT order_id FROM runner_orders WHERE cancellation IS NULL OR cancellation = ''
)
SELECT CAST(COUNT(*) AS BIGINT) AS pizzas_with_both_changes
FROM customer_orders c JOIN d ON c.order_id = d.order_id
WHERE c.exclusions IS NOT NULL AND c.exclusions <> '' AND c.exclusions <> 'null'
  AND c.extras IS NOT NULL AND c.extras <> '' AND c.extras <> 'null'
