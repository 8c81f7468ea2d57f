-- uses: checked_lines
SELECT DISTINCT
    source_table, line_id, symbol, bad_column,
    CASE bad_column
        WHEN 'date' THEN date WHEN 'close' THEN close WHEN 'high' THEN high
        WHEN 'low' THEN low WHEN 'open' THEN open ELSE volume
    END AS bad_value
FROM checked_lines
WHERE bad_column IS NOT NULL
