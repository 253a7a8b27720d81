-- One profile row per customer in purchases or members.
WITH bought AS (
  SELECT p.customer_id,
         COUNT(DISTINCT p.order_date) AS visit_days,
         COUNT(m.product_id) AS total_items,
         SUM(m.price) AS total_revenue,
         SUM(CASE WHEN m.product_name = 'sushi' THEN m.price * 20 ELSE m.price * 10 END) AS total_points
  FROM diner_purchases p LEFT JOIN menu m ON p.product_id = m.product_id
  GROUP BY p.customer_id
)
SELECT COALESCE(b.customer_id, mb.customer_id) AS customer_id,
       mb.customer_id IS NOT NULL AS is_member,
       mb.join_date,
       CAST(COALESCE(b.visit_days, 0) AS BIGINT) AS visit_days,
       CAST(COALESCE(b.total_items, 0) AS BIGINT) AS total_items,
       CAST(b.total_revenue AS BIGINT) AS total_revenue,
       CAST(b.total_points AS BIGINT) AS total_points
FROM bought b FULL OUTER JOIN members mb ON b.customer_id = mb.customer_id
