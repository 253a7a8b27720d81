WITH made AS MATERIALIZED (
    SELECT row_number() OVER () AS line, order_id, pizza_name, toppings, extras, exclusions
    FROM customer_orders JOIN pizza_names USING (pizza_id) LEFT JOIN pizza_recipes USING (pizza_id)
),
lists AS (
    UNPIVOT (SELECT line, toppings, extras, exclusions FROM made) ON toppings, extras, exclusions
    INTO NAME list VALUE ids
),
tokens AS (
    SELECT line, list, unnest(string_split(ids, ', ')) AS token FROM lists WHERE ids NOT IN ('', 'null')
),
uses AS (
    SELECT
        line, topping_name,
        bool_or(list = 'toppings') AS standard, bool_or(list = 'extras') AS extra,
        bool_or(list = 'exclusions') AS excluded
    FROM tokens JOIN pizza_toppings ON token = topping_id::VARCHAR
    GROUP BY ALL
),
entries AS (
    SELECT line, topping_name, CASE WHEN standard AND extra THEN '2x' ELSE '' END || topping_name AS entry
    FROM uses WHERE extra OR (standard AND NOT excluded)
),
tickets AS (
    SELECT line, string_agg(entry, ', ' ORDER BY topping_name, entry) AS ingredients FROM entries GROUP BY line
)
SELECT order_id, pizza_name, ingredients, count(*) AS quantity
FROM made LEFT JOIN tickets USING (line)
GROUP BY ALL
