-- Most frequent value of every array; a tie goes to the value seen first.
WITH c AS (
  SELECT seq_id, value, COUNT(*) AS n, MIN(pos) AS first_pos FROM sequences GROUP BY seq_id, value
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY seq_id ORDER BY n DESC, first_pos ASC) AS rk FROM c
)
SELECT seq_id, value AS mode_value, CAST(n AS BIGINT) AS mode_count FROM r WHERE rk = 1
