-- All per-array results in one row per array.
WITH c AS (
  SELECT seq_id, value, COUNT(*) AS n, MIN(pos) AS first_pos FROM sequences GROUP BY seq_id, value
),
m AS (
  SELECT seq_id, value AS mode_value, n AS mode_count,
         row_number() OVER (PARTITION BY seq_id ORDER BY n DESC, first_pos ASC) AS rk
  FROM c
),
a AS (
  SELECT seq_id, COUNT(*) AS length, SUM(value) AS total,
         SUM(CASE WHEN value % 2 = 1 THEN value ELSE 0 END) AS odd_total,
         SUM(CASE WHEN value IN (2, 3, 5, 7) THEN value ELSE 0 END) AS prime_total,
         MIN(value) AS min_value, MAX(value) AS max_value
  FROM sequences GROUP BY seq_id
)
SELECT a.seq_id, CAST(length AS BIGINT) AS length, CAST(total AS BIGINT) AS total,
       CAST(odd_total AS BIGINT) AS odd_total, CAST(prime_total AS BIGINT) AS prime_total,
       min_value, max_value, mode_value, CAST(mode_count AS BIGINT) AS mode_count
FROM a JOIN m ON a.seq_id = m.seq_id AND m.rk = 1
