-- Ratings that pass the 1-5 (or NULL) rule, each judged on its own.
SELECT order_id, rating, comment, rating_time FROM runner_ratings
WHERE rating IS NULL OR rating BETWEEN 1 AND 5
