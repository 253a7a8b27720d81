-- Per picked-up line and token: recipe + extras - exclusions occurrences, floored at 0; summed per topping.
WITH p AS (SELECT DISTINCT order_id FROM runner_orders WHERE pickup_time IS NOT NULL AND pickup_time <> 'null'),
l AS (SELECT row_number() OVER () AS line_id, c.* FROM customer_orders c JOIN p ON c.order_id = p.order_id),
rt AS (
  SELECT pizza_id, unnest(CASE WHEN toppings IS NULL OR toppings IN ('', 'null') THEN []::VARCHAR[]
                               ELSE string_split(toppings, ', ') END) AS token
  FROM pizza_recipes
),
u AS (
  SELECT l.line_id, rt.token, 1 AS s FROM l JOIN rt ON l.pizza_id = rt.pizza_id
  UNION ALL
  SELECT line_id, unnest(CASE WHEN extras IS NULL OR extras IN ('', 'null') THEN []::VARCHAR[]
                              ELSE string_split(extras, ', ') END) AS token, 1 AS s FROM l
  UNION ALL
  SELECT line_id, unnest(CASE WHEN exclusions IS NULL OR exclusions IN ('', 'null') THEN []::VARCHAR[]
                              ELSE string_split(exclusions, ', ') END) AS token, -1 AS s FROM l
),
net AS (SELECT line_id, token, SUM(s) AS v FROM u GROUP BY line_id, token HAVING SUM(s) > 0)
SELECT t.topping_name, CAST(SUM(v) AS BIGINT) AS topping_count
FROM net JOIN pizza_toppings t ON CAST(t.topping_id AS VARCHAR) = net.token
GROUP BY t.topping_name
HAVING SUM(v) >= 1
