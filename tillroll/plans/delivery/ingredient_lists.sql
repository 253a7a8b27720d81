-- Per order and pizza name: recipe entries of all its lines, extras doubled, exclusions dropped.
WITH lines AS (
  SELECT row_number() OVER () AS line_id, c.order_id, c.pizza_id, n.pizza_name,
         CASE WHEN c.exclusions IS NULL OR c.exclusions IN ('', 'null') THEN []::VARCHAR[]
              ELSE string_split(c.exclusions, ', ') END AS excl,
         CASE WHEN c.extras IS NULL OR c.extras IN ('', 'null') THEN []::VARCHAR[]
              ELSE string_split(c.extras, ', ') END AS extr
  FROM customer_orders c JOIN pizza_names n ON c.pizza_id = n.pizza_id
  WHERE c.pizza_id IN (SELECT pizza_id FROM pizza_recipes)
),
rt AS (
  SELECT pizza_id, unnest(CASE WHEN toppings IS NULL OR toppings IN ('', 'null') THEN []::VARCHAR[]
                               ELSE string_split(toppings, ', ') END) AS token
  FROM pizza_recipes
),
e AS (
  SELECT l.order_id, l.pizza_name, t.topping_name,
         CASE WHEN list_contains(l.extr, rt.token) THEN '2x' || t.topping_name ELSE t.topping_name END AS entry
  FROM lines l
  JOIN rt ON rt.pizza_id = l.pizza_id
  JOIN pizza_toppings t ON CAST(t.topping_id AS VARCHAR) = rt.token
  WHERE list_contains(l.extr, rt.token) OR NOT list_contains(l.excl, rt.token)
),
g AS (SELECT DISTINCT order_id, pizza_name FROM lines)
SELECT g.order_id,
       CASE WHEN COUNT(e.entry) = 0 THEN NULL
            ELSE g.pizza_name || ': ' || string_agg(e.entry, ', ' ORDER BY e.topping_name, e.entry) END AS ingredients_list
FROM g LEFT JOIN e ON g.order_id = e.order_id AND g.pizza_name = e.pizza_name
GROUP BY g.order_id, g.pizza_name
