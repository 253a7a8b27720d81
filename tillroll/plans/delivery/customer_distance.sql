-- Mean kilometres per customer weighted by lines, exact, rounded half away from zero.
WITH r AS (
  SELECT DISTINCT order_id,
         TRY_CAST(NULLIF(regexp_replace(distance, '[^0-9.]', '', 'g'), '') AS DECIMAL(18,4)) AS km
  FROM runner_orders WHERE distance IS NOT NULL AND distance <> 'null'
),
s AS (
  SELECT c.customer_id,
         SUM(CAST(r.km * 10000 AS HUGEINT)) AS n,
         COUNT(r.km) * 10000 AS d
  FROM customer_orders c JOIN r ON c.order_id = r.order_id
  GROUP BY c.customer_id
)
SELECT customer_id,
       CAST(CAST(CASE WHEN d = 0 THEN NULL
            ELSE (CASE WHEN n < 0 THEN -1 ELSE 1 END) * ((200 * abs(n) + d) // (2 * d)) END AS DOUBLE) / 100
            AS DECIMAL(20,2)) AS avg_distance_km
FROM s
