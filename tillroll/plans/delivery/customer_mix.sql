-- Lines per customer and pizza name, no delivery filter.
SELECT c.customer_id, n.pizza_name, CAST(COUNT(*) AS BIGINT) AS pizzas_ordered
FROM customer_orders c JOIN pizza_names n ON c.pizza_id = n.pizza_id
GROUP BY c.customer_id, n.pizza_name
