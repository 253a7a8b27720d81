-- Sum of every array.
SELECT seq_id, CAST(SUM(value) AS BIGINT) AS total FROM sequences GROUP BY seq_id
