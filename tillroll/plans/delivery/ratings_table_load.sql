-- A new ratings table after loading every rating as one batch: all rows, or none if any is out of 1-5.
SELECT order_id, rating, comment, rating_time FROM runner_ratings
WHERE NOT EXISTS (SELECT 1 FROM runner_ratings WHERE rating < 1 OR rating > 5)
