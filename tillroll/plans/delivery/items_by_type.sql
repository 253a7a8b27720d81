-- Delivered lines per pizza type.
WITH d AS (
  SELECT DISTINCT order_id FROM runner_orders WHERE cancellation IS NULL OR cancellation = ''
)
SELECT c.pizza_id, n.pizza_name, CAST(COUNT(*) AS BIGINT) AS pizzas_delivered
FROM customer_orders c
JOIN d ON c.order_id = d.order_id
JOIN pizza_names n ON c.pizza_id = n.pizza_id
GROUP BY c.pizza_id, n.pizza_name
