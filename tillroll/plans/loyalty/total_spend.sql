-- Menu-price total per customer over purchases that are on the menu.
SELECT p.customer_id, CAST(SUM(m.price) AS BIGINT) AS total_revenue
FROM diner_purchases p JOIN menu m ON p.product_id = m.product_id
GROUP BY p.customer_id
