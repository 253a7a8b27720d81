-- Most lines in one order, every order considered.
SELECT CAST(MAX(n) AS BIGINT) AS max_pizzas_in_order
FROM (SELECT order_id, COUNT(*) AS n FROM customer_orders GROUP BY order_id) t
