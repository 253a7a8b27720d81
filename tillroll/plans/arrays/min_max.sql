-- Smallest and largest value of every array.
SELECT seq_id, MIN(value) AS min_value, MAX(value) AS max_value FROM sequences GROUP BY seq_id
