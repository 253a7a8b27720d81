-- Topping names of each pizza's recipe, in binary order.
WITH rt AS (
  SELECT pizza_id, unnest(CASE WHEN toppings IS NULL OR toppings IN ('', 'null') THEN []::VARCHAR[]
                               ELSE string_split(toppings, ', ') END) AS token
  FROM pizza_recipes
)
SELECT n.pizza_name, string_agg(t.topping_name, ', ' ORDER BY t.topping_name) AS standard_ingredients
FROM rt
JOIN pizza_toppings t ON CAST(t.topping_id AS VARCHAR) = rt.token
JOIN pizza_names n ON n.pizza_id = rt.pizza_id
GROUP BY n.pizza_name
