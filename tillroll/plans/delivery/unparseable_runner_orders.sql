-- Present values that cannot be read as a time, kilometres or whole minutes.
WITH r AS (SELECT DISTINCT * FROM runner_orders)
SELECT order_id, 'pickup_time' AS bad_column, pickup_time AS bad_text FROM r
WHERE pickup_time IS NOT NULL AND pickup_time <> 'null'
  AND NOT (regexp_full_match(pickup_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
           AND try_strptime(pickup_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
UNION ALL
SELECT order_id, 'distance', distance FROM r
WHERE distance IS NOT NULL AND distance <> 'null'
  AND TRY_CAST(NULLIF(regexp_replace(distance, '[^0-9.]', '', 'g'), '') AS DECIMAL(18,4)) IS NULL
UNION ALL
SELECT order_id, 'duration', duration FROM r
WHERE duration IS NOT NULL AND duration <> 'null'
  AND NOT (regexp_full_match(trim(regexp_replace(duration, '(minutes|mins|minute)$', '')), '[+-]?[0-9]+')
           AND TRY_CAST(trim(regexp_replace(duration, '(minutes|mins|minute)$', '')) AS INTEGER) IS NOT NULL)
