-- Every list token that equals no topping id written in decimal.
WITH lt AS (
  SELECT order_id, 'exclusions' AS list_column,
         unnest(CASE WHEN exclusions IS NULL OR exclusions IN ('', 'null') THEN []::VARCHAR[]
                     ELSE string_split(exclusions, ', ') END) AS token
  FROM customer_orders
  UNION ALL
  SELECT order_id, 'extras' AS list_column,
         unnest(CASE WHEN extras IS NULL OR extras IN ('', 'null') THEN []::VARCHAR[]
                     ELSE string_split(extras, ', ') END) AS token
  FROM customer_orders
)
SELECT order_id, list_column, token FROM lt
WHERE token NOT IN (SELECT CAST(topping_id AS VARCHAR) FROM pizza_toppings)
