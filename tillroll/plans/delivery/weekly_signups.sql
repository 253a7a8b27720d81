-- Runners per seven-day block of the year as two-digit text.
SELECT lpad(CAST((dayofyear(registration_date) - 1) // 7 + 1 AS VARCHAR), 2, '0') AS week_start,
       CAST(COUNT(*) AS BIGINT) AS total_runners
FROM runners GROUP BY 1 ORDER BY 1 NULLS LAST
