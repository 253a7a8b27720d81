-- Distinct runner rows with parsed pickup, kilometres, minutes and the three status flags.
SELECT order_id, runner_id,
       CASE WHEN regexp_full_match(pickup_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
            THEN try_strptime(pickup_time, '%Y-%m-%d %H:%M:%S') END AS pickup_time,
       CASE WHEN distance IS NULL OR distance = 'null' THEN NULL
            ELSE TRY_CAST(NULLIF(regexp_replace(distance, '[^0-9.]', '', 'g'), '') AS DECIMAL(18,4)) END AS distance_km,
       CASE WHEN duration IS NULL OR duration = 'null' THEN NULL
            WHEN regexp_full_match(trim(regexp_replace(duration, '(minutes|mins|minute)$', '')), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(regexp_replace(duration, '(minutes|mins|minute)$', '')) AS INTEGER) END AS duration_minutes,
       CASE WHEN cancellation IS NULL OR cancellation IN ('', 'null') THEN NULL ELSE cancellation END AS cancellation,
       (cancellation IS NULL OR cancellation = '') AS delivered,
       (cancellation IS NULL OR cancellation IN ('', 'null')) AS not_cancelled,
       (pickup_time IS NOT NULL AND pickup_time <> 'null') AS picked_up
FROM (SELECT DISTINCT * FROM runner_orders) r
