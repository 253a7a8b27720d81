WITH records AS (
    SELECT
        strptime(week_date, '%d/%m/%y')::DATE AS day, region, platform, customer_type, sales,
        CASE right(segment, 1)
            WHEN '1' THEN 'Young Adults' WHEN '2' THEN 'Middle Aged'
            WHEN '3' THEN 'Retirees' WHEN '4' THEN 'Retirees' ELSE 'unknown' END AS age_band,
        CASE left(segment, 1) WHEN 'C' THEN 'Couples' WHEN 'F' THEN 'Families' ELSE 'unknown' END AS demographic
    FROM weekly_sales
),
areas AS (
    UNPIVOT records ON region, platform, customer_type, age_band, demographic INTO NAME area VALUE area_value
),
sums AS (
    SELECT
        year(day) AS calendar_year, area, area_value,
        coalesce(sum(sales) FILTER (week(day) < 25), 0) AS sales_before,
        coalesce(sum(sales) FILTER (week(day) >= 25), 0) AS sales_after
    FROM areas WHERE week(day) BETWEEN 13 AND 36
    GROUP BY ALL
)
SELECT
    *,
    sign(sales_after - sales_before)
        * ((20000 * abs(sales_after - sales_before) + sales_before) // (2 * nullif(sales_before, 0)))::DECIMAL(20, 0)
        * 0.01 AS change_percentage
FROM sums
