-- Longest minus shortest readable whole-minute duration.
WITH m AS (
  SELECT trim(regexp_replace(duration, '(minutes|mins|minute)$', '')) AS bare
  FROM runner_orders WHERE duration IS NOT NULL AND duration <> 'null'
)
SELECT CAST(MAX(v) - MIN(v) AS INTEGER) AS delivery_time_difference
FROM (SELECT CASE WHEN regexp_full_match(bare, '[+-]?[0-9]+') THEN TRY_CAST(bare AS INTEGER) END AS v FROM m) t
