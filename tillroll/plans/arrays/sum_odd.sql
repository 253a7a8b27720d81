-- Sum of the odd values of every array (remainder with the sign of the value).
SELECT seq_id, CAST(SUM(CASE WHEN value % 2 = 1 THEN value ELSE 0 END) AS BIGINT) AS odd_total
FROM sequences GROUP BY seq_id
