-- Most requested exclusion topping over all lines; ties go to the name first in binary order.
WITH tok AS (
  SELECT unnest(CASE WHEN exclusions IS NULL OR exclusions IN ('', 'null') THEN []::VARCHAR[]
                     ELSE string_split(exclusions, ', ') END) AS token
  FROM customer_orders
)
SELECT t.topping_name, CAST(COUNT(*) AS BIGINT) AS exclusion_count
FROM tok JOIN pizza_toppings t ON CAST(t.topping_id AS VARCHAR) = tok.token
GROUP BY t.topping_name
ORDER BY exclusion_count DESC, t.topping_name ASC
LIMIT 1
