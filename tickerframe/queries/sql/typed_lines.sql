-- The readable price lines.
-- uses: checked_lines
SELECT
    source_table, line_id, fetched_at, symbol, day AS date,
    numbers[1] AS close, numbers[2] AS high, numbers[3] AS low, numbers[4] AS open, shares AS volume
FROM checked_lines
WHERE bad_column IS NULL
