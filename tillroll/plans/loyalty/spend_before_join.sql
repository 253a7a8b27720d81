-- Items and spend of each member strictly before joining.
SELECT p.customer_id,
       CAST(COUNT(*) AS BIGINT) AS total_items,
       CAST(SUM(m.price) AS BIGINT) AS total_spent
FROM diner_purchases p
JOIN members mb ON p.customer_id = mb.customer_id
JOIN menu m ON p.product_id = m.product_id
WHERE p.order_date < mb.join_date
GROUP BY p.customer_id
