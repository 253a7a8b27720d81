-- Every moment at which a delivery starts or a day begins, with the deliveries that are then under way.
WITH trips AS (
    SELECT runner_id, try_strptime(pickup_time, '%Y-%m-%d %H:%M:%S') AS s,
           CASE WHEN regexp_full_match(trim(regexp_replace(duration, '(minutes|mins|minute)$', '')), '[+-]?[0-9]+')
                THEN TRY_CAST(trim(regexp_replace(duration, '(minutes|mins|minute)$', '')) AS INTEGER) END AS minutes
    FROM (SELECT DISTINCT * FROM runner_orders) r
    WHERE regexp_full_match(pickup_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
)
, spans AS (
    SELECT s, s + to_minutes(minutes) AS e FROM trips WHERE minutes >= 1 AND s IS NOT NULL
), moments AS (
    SELECT s AS t FROM spans
    UNION
    SELECT unnest(generate_series(date_trunc('day', s), e - INTERVAL 1 SECOND, INTERVAL 1 DAY)) FROM spans
), loads AS (
    SELECT t, count(*) AS n FROM moments JOIN spans ON s <= t AND e > t GROUP BY t
)
SELECT CAST(t AS DATE) AS delivery_day, max(n) AS peak_deliveries, arg_max(t, (n, -epoch(t))) AS peak_time
FROM loads GROUP BY 1
