-- Each customer's most purchased item names, ties kept.
WITH counts AS (
  SELECT p.customer_id, m.product_name, COUNT(*) AS purchase_count
  FROM diner_purchases p JOIN menu m ON p.product_id = m.product_id
  GROUP BY p.customer_id, m.product_name
)
SELECT customer_id, product_name, CAST(purchase_count AS BIGINT) AS purchase_count
FROM counts c
WHERE purchase_count = (SELECT MAX(purchase_count) FROM counts c2 WHERE c2.customer_id = c.customer_id)
