-- Most lines in one delivered order.
WITH d AS (
  SELECT DISTINCT order_id FROM runner_orders WHERE cancellation IS NULL OR cancellation = ''
)
SELECT CAST(MAX(n) AS BIGINT) AS max_pizzas_in_order
FROM (
  SELECT c.order_id, COUNT(*) AS n
  FROM customer_orders c JOIN d ON c.order_id = d.order_id
  GROUP BY c.order_id
) t
