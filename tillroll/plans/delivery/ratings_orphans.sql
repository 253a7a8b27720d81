-- Ratings whose order is in neither order table.
SELECT order_id, rating, comment, rating_time FROM runner_ratings
WHERE order_id NOT IN (SELECT order_id FROM customer_orders)
  AND order_id NOT IN (SELECT order_id FROM runner_orders)
