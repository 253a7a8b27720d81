-- Members' points to 2021-01-31; the first week from joining earns 20 per unit for every item.
SELECT p.customer_id,
       CAST(SUM(CASE
         WHEN p.order_date BETWEEN mb.join_date AND mb.join_date + INTERVAL 6 DAY THEN m.price * 20
         WHEN m.product_name = 'sushi' THEN m.price * 20
         ELSE m.price * 10
       END) AS BIGINT) AS total_points
FROM diner_purchases p
JOIN members mb ON p.customer_id = mb.customer_id
JOIN menu m ON p.product_id = m.product_id
WHERE p.order_date <= DATE '2021-01-31'
GROUP BY p.customer_id
