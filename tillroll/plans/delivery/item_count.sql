-- Number of order lines.
SELECT CAST(COUNT(*) AS BIGINT) AS total_pizzas_ordered FROM customer_orders
