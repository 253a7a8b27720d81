-- Mean rating with and without each word, over ratings that have a comment.
WITH counting AS (
    SELECT row_number() OVER () AS id, rating, comment FROM runner_ratings
    WHERE rating BETWEEN 1 AND 5 AND comment IS NOT NULL
), words AS (
    SELECT DISTINCT id, rating, lower(unnest(regexp_extract_all(comment, '\p{L}[\p{L}\p{M}]*'))) AS word FROM counting
), sums AS (SELECT count(*) AS n, sum(rating) AS s FROM counting)
SELECT word, count(*) AS ratings, sum(rating) / count(*) AS avg_rating,
       (any_value(s) - sum(rating)) / nullif(any_value(n) - count(*), 0) AS avg_rating_without
FROM words, sums GROUP BY word
