-- Each delivery against the latest end of all earlier ones of its runner.
WITH trips AS (
    SELECT runner_id, try_strptime(pickup_time, '%Y-%m-%d %H:%M:%S') AS s,
           CASE WHEN regexp_full_match(trim(regexp_replace(duration, '(minutes|mins|minute)$', '')), '[+-]?[0-9]+')
                THEN TRY_CAST(trim(regexp_replace(duration, '(minutes|mins|minute)$', '')) AS INTEGER) END AS minutes
    FROM (SELECT DISTINCT * FROM runner_orders) r
    WHERE regexp_full_match(pickup_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
)
, times AS (
    SELECT runner_id, s, max(s + to_minutes(greatest(coalesce(minutes, 0), 0))) AS e, count(*) AS n
    FROM trips WHERE runner_id IS NOT NULL AND s IS NOT NULL GROUP BY runner_id, s
), marked AS (
    SELECT *, max(e) OVER (PARTITION BY runner_id ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS free
    FROM times
), numbered AS (
    SELECT *, sum(CASE WHEN free IS NULL OR s > free + INTERVAL 120 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY runner_id ORDER BY s) AS shift
    FROM marked
)
SELECT runner_id, min(s) AS shift_start, max(e) AS shift_end, CAST(sum(n) AS BIGINT) AS deliveries
FROM numbered GROUP BY runner_id, shift
