-- Orders with two or more runner rows, and how many distinct versions they have.
SELECT order_id, CAST(COUNT(*) AS BIGINT) AS copies,
       CAST(COUNT(DISTINCT (runner_id, pickup_time, distance, duration, cancellation)) AS BIGINT) AS distinct_versions
FROM runner_orders GROUP BY order_id HAVING COUNT(*) >= 2
