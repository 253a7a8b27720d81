-- Delivered lines with and without any present change list, per customer.
WITH d AS (
  SELECT DISTINCT order_id FROM runner_orders WHERE cancellation IS NULL OR cancellation = ''
),
l AS (
  SELECT c.customer_id,
         (c.exclusions IS NOT NULL AND c.exclusions <> '' AND c.exclusions <> 'null') AS has_excl,
         (c.extras IS NOT NULL AND c.extras <> '' AND c.extras <> 'null') AS has_extra
  FROM customer_orders c JOIN d ON c.order_id = d.order_id
)
SELECT customer_id,
       CAST(COUNT(*) FILTER (WHERE has_excl OR has_extra) AS BIGINT) AS pizzas_with_changes,
       CAST(COUNT(*) FILTER (WHERE NOT (has_excl OR has_extra)) AS BIGINT) AS pizzas_without_changes
FROM l GROUP BY customer_id
