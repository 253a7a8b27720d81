-- One label per order line on its own.
WITH lines AS (
  SELECT row_number() OVER () AS line_id, c.*, n.pizza_name
  FROM customer_orders c JOIN pizza_names n ON c.pizza_id = n.pizza_id
),
lt AS (
  SELECT line_id, 'exclusions' AS kind,
         unnest(CASE WHEN exclusions IS NULL OR exclusions IN ('', 'null') THEN []::VARCHAR[]
                     ELSE string_split(exclusions, ', ') END) AS token
  FROM lines
  UNION ALL
  SELECT line_id, 'extras' AS kind,
         unnest(CASE WHEN extras IS NULL OR extras IN ('', 'null') THEN []::VARCHAR[]
                     ELSE string_split(extras, ', ') END) AS token
  FROM lines
),
named AS (
  SELECT DISTINCT lt.line_id, lt.kind, t.topping_name
  FROM lt JOIN pizza_toppings t ON CAST(t.topping_id AS VARCHAR) = lt.token
),
agg AS (
  SELECT line_id,
         string_agg(topping_name, ', ' ORDER BY topping_name) FILTER (WHERE kind = 'exclusions') AS ex,
         string_agg(topping_name, ', ' ORDER BY topping_name) FILTER (WHERE kind = 'extras') AS xt
  FROM named GROUP BY line_id
)
SELECT l.order_id,
       l.pizza_name || COALESCE(' - Exclude ' || a.ex, '') || COALESCE(' - Extra ' || a.xt, '') AS order_item
FROM lines l LEFT JOIN agg a ON l.line_id = a.line_id
