-- Remove the element at position 1 from every array of at least two elements.
WITH n AS (SELECT seq_id, COUNT(*) AS n FROM sequences GROUP BY seq_id)
SELECT s.seq_id, CAST(CASE WHEN n.n - 1 >= 1 AND s.pos > 1 THEN s.pos - 1 ELSE s.pos END AS INTEGER) AS pos, s.value
FROM sequences s JOIN n ON s.seq_id = n.seq_id
WHERE NOT (n.n - 1 >= 1 AND s.pos = 1)
