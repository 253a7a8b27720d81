-- Members' lines on the last purchase date strictly before joining.
WITH lasts AS (
  SELECT p.customer_id, MAX(p.order_date) AS d
  FROM diner_purchases p JOIN members mb ON p.customer_id = mb.customer_id
  WHERE p.order_date < mb.join_date
  GROUP BY p.customer_id
)
SELECT p.customer_id, m.product_name
FROM diner_purchases p
JOIN lasts l ON p.customer_id = l.customer_id AND p.order_date = l.d
JOIN menu m ON p.product_id = m.product_id
