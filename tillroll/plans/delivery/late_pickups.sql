-- Orders without any pickup up to 30 minutes after their earliest line.
WITH placed AS (SELECT order_id, min(order_time) AS order_time FROM customer_orders GROUP BY order_id)
SELECT order_id, order_time, order_time + INTERVAL 30 MINUTE AS due_time
FROM placed p
WHERE NOT EXISTS (
    SELECT 1 FROM runner_orders r
    WHERE r.order_id = p.order_id AND regexp_full_match(pickup_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
      AND try_strptime(pickup_time, '%Y-%m-%d %H:%M:%S') <= p.order_time + INTERVAL 30 MINUTE
)
