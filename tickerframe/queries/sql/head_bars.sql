-- uses: ingest_bars
SELECT symbol, (row_number() OVER (PARTITION BY symbol ORDER BY date))::INTEGER AS bar_no, * EXCLUDE (symbol)
FROM ingest_bars
QUALIFY bar_no <= 5
