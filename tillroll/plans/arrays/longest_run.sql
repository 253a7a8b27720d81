WITH places AS (
    SELECT seq_id, pos, value, pos - row_number() OVER (PARTITION BY seq_id, value ORDER BY pos) AS shift
    FROM sequences
),
runs AS (
    SELECT seq_id, value, min(pos) AS run_start, count(*) AS run_length
    FROM places GROUP BY seq_id, value, shift
)
SELECT seq_id, value AS run_value, run_start, run_length
FROM runs
QUALIFY row_number() OVER (PARTITION BY seq_id ORDER BY run_length DESC, run_start) = 1
