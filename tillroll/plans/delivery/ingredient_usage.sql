-- Recipe and extra tokens of picked-up lines EXCEPT ALL their exclusion tokens, per topping.
WITH p AS (SELECT DISTINCT order_id FROM runner_orders WHERE pickup_time IS NOT NULL AND pickup_time <> 'null'),
l AS (SELECT c.* FROM customer_orders c JOIN p ON c.order_id = p.order_id),
rt AS (
  SELECT pizza_id, unnest(CASE WHEN toppings IS NULL OR toppings IN ('', 'null') THEN []::VARCHAR[]
                               ELSE string_split(toppings, ', ') END) AS token
  FROM pizza_recipes
),
a AS (
  SELECT rt.token FROM l JOIN rt ON l.pizza_id = rt.pizza_id
  UNION ALL
  SELECT unnest(CASE WHEN extras IS NULL OR extras IN ('', 'null') THEN []::VARCHAR[]
                     ELSE string_split(extras, ', ') END) AS token FROM l
),
b AS (
  SELECT unnest(CASE WHEN exclusions IS NULL OR exclusions IN ('', 'null') THEN []::VARCHAR[]
                     ELSE string_split(exclusions, ', ') END) AS token FROM l
),
kept AS (SELECT token FROM a EXCEPT ALL SELECT token FROM b)
SELECT t.topping_name, CAST(COUNT(*) AS BIGINT) AS topping_count
FROM kept JOIN pizza_toppings t ON CAST(t.topping_id AS VARCHAR) = kept.token
GROUP BY t.topping_name
