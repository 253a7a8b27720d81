-- Kilometres per hour of each distinct runner row with a distance and a duration.
WITH r AS (
  SELECT DISTINCT * FROM runner_orders
  WHERE distance IS NOT NULL AND distance <> 'null' AND duration IS NOT NULL AND duration <> 'null'
),
v AS (
  SELECT runner_id, order_id,
         CAST(TRY_CAST(NULLIF(regexp_replace(distance, '[^0-9.]', '', 'g'), '') AS DECIMAL(18,4)) * 10000 AS HUGEINT) * 60 AS n,
         CAST(CASE WHEN regexp_full_match(trim(regexp_replace(duration, '(minutes|mins|minute)$', '')), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(regexp_replace(duration, '(minutes|mins|minute)$', '')) AS INTEGER) END AS HUGEINT) * 10000 AS d
  FROM r
)
SELECT runner_id, order_id,
       CAST(CAST(CASE WHEN d = 0 THEN NULL
            ELSE (CASE WHEN (n < 0) <> (d < 0) THEN -1 ELSE 1 END) * ((200 * abs(n) + abs(d)) // (2 * abs(d))) END AS DOUBLE) / 100
            AS DECIMAL(20,2)) AS speed_km_per_hour
FROM v
