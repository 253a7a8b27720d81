-- Members' lines on the first purchase date on or after joining.
WITH firsts AS (
  SELECT p.customer_id, MIN(p.order_date) AS d
  FROM diner_purchases p JOIN members mb ON p.customer_id = mb.customer_id
  WHERE p.order_date >= mb.join_date
  GROUP BY p.customer_id
)
SELECT p.customer_id, m.product_name
FROM diner_purchases p
JOIN firsts f ON p.customer_id = f.customer_id AND p.order_date = f.d
JOIN menu m ON p.product_id = m.product_id
