-- All pairs of names within one edit.
WITH entries AS (
    SELECT 'region' AS name_column, region AS name, sales FROM weekly_sales
    UNION ALL SELECT 'platform', platform, sales FROM weekly_sales
), names AS (
    SELECT name_column, name, count(*) AS records, sum(sales) AS sales FROM entries GROUP BY ALL
)
SELECT a.name_column, a.name AS rare_name, b.name AS common_name, a.records AS rare_records,
       b.records AS common_records, CAST(a.sales AS BIGINT) AS rare_sales
FROM names a JOIN names b ON a.name_column = b.name_column AND a.name <> b.name
WHERE levenshtein(a.name, b.name) = 1 AND (a.records < b.records OR (a.records = b.records AND a.name > b.name))
