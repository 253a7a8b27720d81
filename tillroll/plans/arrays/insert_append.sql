-- Insert 5 at position 1 into every array with 1 <= n, which appends to one-element arrays.
WITH n AS (SELECT seq_id, COUNT(*) AS n FROM sequences GROUP BY seq_id)
SELECT s.seq_id, CAST(CASE WHEN 1 <= n.n AND s.pos >= 1 THEN s.pos + 1 ELSE s.pos END AS INTEGER) AS pos, s.value
FROM sequences s JOIN n ON s.seq_id = n.seq_id
UNION ALL
SELECT seq_id, 1 AS pos, 5 AS value FROM n WHERE 1 <= n
