-- Most requested extra topping over all lines; ties go to the name first in binary order.
WITH tok AS (
  SELECT unnest(CASE WHEN extras IS NULL OR extras IN ('', 'null') THEN []::VARCHAR[]
                     ELSE string_split(extras, ', ') END) AS token
  FROM customer_orders
)
SELECT t.topping_name, CAST(COUNT(*) AS BIGINT) AS extra_count
FROM tok JOIN pizza_toppings t ON CAST(t.topping_id AS VARCHAR) = tok.token
GROUP BY t.topping_name
ORDER BY extra_count DESC, t.topping_name ASC
LIMIT 1
