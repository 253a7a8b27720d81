-- Base price of picked-up lines: 12 per Meatlovers, 10 per Vegetarian, else 0.
WITH p AS (SELECT DISTINCT order_id FROM runner_orders WHERE pickup_time IS NOT NULL AND pickup_time <> 'null')
SELECT CAST(SUM(CASE WHEN n.pizza_name = 'Meatlovers' THEN 12 WHEN n.pizza_name = 'Vegetarian' THEN 10 ELSE 0 END) AS BIGINT) AS total_revenue
FROM customer_orders c JOIN p ON c.order_id = p.order_id JOIN pizza_names n ON c.pizza_id = n.pizza_id
