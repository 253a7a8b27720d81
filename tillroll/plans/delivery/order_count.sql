-- Distinct orders that have lines.
SELECT CAST(COUNT(DISTINCT order_id) AS BIGINT) AS unique_customer_orders FROM customer_orders
