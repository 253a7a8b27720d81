-- Lines on each customer's earliest purchase date, found before the menu join.
WITH firsts AS (
  SELECT customer_id, MIN(order_date) AS first_date
  FROM diner_purchases GROUP BY customer_id
)
SELECT p.customer_id, p.order_date, p.product_id, m.product_name
FROM diner_purchases p
JOIN firsts f ON p.customer_id = f.customer_id AND p.order_date = f.first_date
JOIN menu m ON p.product_id = m.product_id
