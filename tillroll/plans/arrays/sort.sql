-- Every array sorted ascending, positions renumbered from 0.
SELECT seq_id, CAST(row_number() OVER (PARTITION BY seq_id ORDER BY value, pos) - 1 AS INTEGER) AS pos, value
FROM sequences
