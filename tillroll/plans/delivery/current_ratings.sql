-- The latest valid rating of each order.
SELECT order_id, rating, comment, rating_time
FROM runner_ratings
WHERE rating IS NULL OR rating BETWEEN 1 AND 5
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY rating_time DESC, rating DESC NULLS LAST, comment DESC NULLS LAST
) = 1
