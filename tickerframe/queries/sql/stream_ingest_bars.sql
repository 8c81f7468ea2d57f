-- uses: accepted_lines
SELECT symbol, date, line_id, close, high, low, open, volume
FROM accepted_lines
WHERE source_table = 'stock_bars'
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC, line_id DESC) = 1
