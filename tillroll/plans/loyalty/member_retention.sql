-- Members who buy again within 30 days of their first purchase date on or after joining, per join month.
WITH d AS (SELECT DISTINCT customer_id, order_date FROM diner_purchases),
f AS (
  SELECT d.customer_id, mb.join_date, MIN(d.order_date) AS first_date
  FROM d JOIN members mb ON d.customer_id = mb.customer_id
  WHERE d.order_date >= mb.join_date
  GROUP BY d.customer_id, mb.join_date
),
r AS (
  SELECT f.*, EXISTS (
    SELECT 1 FROM d WHERE d.customer_id = f.customer_id
      AND d.order_date > f.first_date AND d.order_date <= f.first_date + INTERVAL 30 DAY
  ) AS back
  FROM f
),
m AS (
  SELECT CAST(date_trunc('month', join_date) AS DATE) AS join_month, COUNT(*) AS members,
         COUNT(*) FILTER (WHERE back) AS retained
  FROM r GROUP BY 1
)
SELECT join_month, CAST(members AS BIGINT) AS members, CAST(retained AS BIGINT) AS retained,
       CAST(CAST((20000 * retained + members) // (2 * members) AS DOUBLE) / 100 AS DECIMAL(20,2)) AS retention_percentage
FROM m
