-- uses: accepted_lines
SELECT
    symbol, date, close, high, low, open, volume,
    CASE
        WHEN fetched_at < TIMESTAMP '2026-01-01' THEN 'kept'
        WHEN min(fetched_at) OVER (PARTITION BY symbol, date) < TIMESTAMP '2026-01-01' THEN 'updated'
        ELSE 'inserted'
    END AS action
FROM accepted_lines
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC, line_id DESC) = 1
