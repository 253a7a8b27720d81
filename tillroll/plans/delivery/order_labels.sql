-- One label per order and pizza id, the lists of all its lines merged.
WITH lt AS (
  SELECT order_id, pizza_id, 'exclusions' AS kind,
         unnest(CASE WHEN exclusions IS NULL OR exclusions IN ('', 'null') THEN []::VARCHAR[]
                     ELSE string_split(exclusions, ', ') END) AS token
  FROM customer_orders
  UNION ALL
  SELECT order_id, pizza_id, 'extras' AS kind,
         unnest(CASE WHEN extras IS NULL OR extras IN ('', 'null') THEN []::VARCHAR[]
                     ELSE string_split(extras, ', ') END) AS token
  FROM customer_orders
),
named AS (
  SELECT DISTINCT lt.order_id, lt.pizza_id, lt.kind, t.topping_name
  FROM lt JOIN pizza_toppings t ON CAST(t.topping_id AS VARCHAR) = lt.token
),
agg AS (
  SELECT order_id, pizza_id,
         string_agg(topping_name, ', ' ORDER BY topping_name) FILTER (WHERE kind = 'exclusions') AS ex,
         string_agg(topping_name, ', ' ORDER BY topping_name) FILTER (WHERE kind = 'extras') AS xt
  FROM named GROUP BY order_id, pizza_id
),
g AS (
  SELECT DISTINCT c.order_id, c.pizza_id, n.pizza_name
  FROM customer_orders c JOIN pizza_names n ON c.pizza_id = n.pizza_id
)
SELECT g.order_id,
       g.pizza_name || COALESCE(' - Exclude ' || a.ex, '') || COALESCE(' - Extra ' || a.xt, '') AS order_item
FROM g LEFT JOIN agg a ON g.order_id = a.order_id AND g.pizza_id = a.pizza_id
