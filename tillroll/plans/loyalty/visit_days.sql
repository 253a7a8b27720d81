-- Distinct non-NULL purchase dates per customer.
SELECT customer_id, CAST(COUNT(DISTINCT order_date) AS BIGINT) AS visit_days
FROM diner_purchases
GROUP BY customer_id
