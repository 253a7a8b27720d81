-- Lines with their exclusion and extra lists split on ', '.
SELECT order_id, customer_id, pizza_id, order_time,
       CASE WHEN exclusions IS NULL OR exclusions IN ('', 'null') THEN []::VARCHAR[]
            ELSE string_split(exclusions, ', ') END AS exclusion_tokens,
       CASE WHEN extras IS NULL OR extras IN ('', 'null') THEN []::VARCHAR[]
            ELSE string_split(extras, ', ') END AS extra_tokens
FROM customer_orders
