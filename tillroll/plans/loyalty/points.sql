-- 10 points per unit of price, 20 for the item named exactly 'sushi'.
SELECT p.customer_id,
       CAST(SUM(CASE WHEN m.product_name = 'sushi' THEN m.price * 20 ELSE m.price * 10 END) AS BIGINT) AS total_points
FROM diner_purchases p JOIN menu m ON p.product_id = m.product_id
GROUP BY p.customer_id
