-- Orders present in exactly one of the two order tables.
WITH a AS (SELECT DISTINCT order_id FROM customer_orders),
b AS (SELECT DISTINCT order_id FROM runner_orders)
SELECT COALESCE(a.order_id, b.order_id) AS order_id,
       CASE WHEN b.order_id IS NULL THEN 'runner_orders' ELSE 'customer_orders' END AS missing_from
FROM a FULL OUTER JOIN b ON a.order_id = b.order_id
WHERE a.order_id IS NULL OR b.order_id IS NULL
