-- Mean of the records' rounded average transaction per year and platform.
WITH raw AS (
  SELECT *,
         CAST(split_part(week_date, '/', 1) AS INTEGER) AS dd,
         CAST(split_part(week_date, '/', 2) AS INTEGER) AS mm,
         CAST(split_part(week_date, '/', 3) AS INTEGER) AS yy
  FROM weekly_sales
),
dated AS (
  SELECT make_date(CASE WHEN yy < 70 THEN 2000 + yy ELSE 1900 + yy END, mm, dd) AS d, *
  FROM raw
),
clean AS (
  SELECT d AS week_date,
         CAST(weekofyear(d) AS INTEGER) AS week_number,
         CAST(month(d) AS INTEGER) AS month_number,
         CAST(year(d) AS INTEGER) AS calendar_year,
         region, platform,
         CASE WHEN segment = 'null' THEN 'unknown' ELSE segment END AS segment,
         CASE right(segment, 1) WHEN '1' THEN 'Young Adults' WHEN '2' THEN 'Middle Aged'
              WHEN '3' THEN 'Retirees' WHEN '4' THEN 'Retirees' ELSE 'unknown' END AS age_band,
         CASE left(segment, 1) WHEN 'C' THEN 'Couples' WHEN 'F' THEN 'Families' ELSE 'unknown' END AS demographic,
         customer_type, transactions, sales,
         CAST(CAST(CASE WHEN transactions = 0 THEN NULL
              ELSE (CASE WHEN (sales < 0) <> (transactions < 0) THEN -1 ELSE 1 END)
                   * ((200 * abs(CAST(sales AS HUGEINT)) + abs(transactions)) // (2 * abs(CAST(transactions AS HUGEINT)))) END
              AS DOUBLE) / 100 AS DECIMAL(20,2)) AS avg_transaction
  FROM dated
)
, g AS (
  SELECT calendar_year, platform, SUM(CAST(avg_transaction * 100 AS HUGEINT)) AS n, COUNT(avg_transaction) * 100 AS d
  FROM clean GROUP BY calendar_year, platform
)
SELECT calendar_year, platform,
       CAST(CAST(CASE WHEN d = 0 THEN NULL ELSE (CASE WHEN n < 0 THEN -1 ELSE 1 END)
            * ((200 * abs(n) + d) // (2 * d)) END AS DOUBLE) / 100 AS DECIMAL(20,2)) AS avg_transaction_size
FROM g
