-- Every possible break of every series, with the squared differences it leaves, in exact numbers.
WITH clean AS (
    SELECT region, platform, customer_type, CAST(sales AS HUGEINT) AS sales,
           CASE right(segment, 1) WHEN '1' THEN 'Young Adults' WHEN '2' THEN 'Middle Aged' WHEN '3' THEN 'Retirees'
                WHEN '4' THEN 'Retirees' ELSE 'unknown' END AS age_band,
           CASE left(segment, 1) WHEN 'C' THEN 'Couples' WHEN 'F' THEN 'Families' ELSE 'unknown' END AS demographic,
           make_date(
               CASE WHEN CAST(split_part(week_date, '/', 3) AS INT) >= 70 THEN 1900 ELSE 2000 END
               + CAST(split_part(week_date, '/', 3) AS INT),
               CAST(split_part(week_date, '/', 2) AS INT), CAST(split_part(week_date, '/', 1) AS INT)) AS week
    FROM weekly_sales
), areas AS (
    UNPIVOT clean ON region, platform, customer_type, age_band, demographic INTO NAME area VALUE area_value
), series AS (
    SELECT area, area_value, week, sum(sales) AS x FROM areas GROUP BY ALL
), breaks AS (
    SELECT a.area, a.area_value, a.week AS break_week, count(*) AS n, count(*) FILTER (b.week < a.week) AS m,
           sum(b.x) AS total, sum(b.x) FILTER (b.week < a.week) AS before, min(b.x) < max(b.x) AS varies
    FROM series a JOIN series b USING (area, area_value) GROUP BY ALL
)
SELECT area, area_value, break_week, before / m AS mean_before, (total - before) / (n - m) AS mean_after
FROM breaks WHERE m >= 4 AND n - m >= 4 AND varies
QUALIFY row_number() OVER (
    PARTITION BY area, area_value
    ORDER BY before / m * before + (total - before) / (n - m) * (total - before) DESC, break_week
) = 1
