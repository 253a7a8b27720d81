-- Sum of the values in {2, 3, 5, 7} of every array.
SELECT seq_id, CAST(SUM(CASE WHEN value IN (2, 3, 5, 7) THEN value ELSE 0 END) AS BIGINT) AS prime_total
FROM sequences GROUP BY seq_id
