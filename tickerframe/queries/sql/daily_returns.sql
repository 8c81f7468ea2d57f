-- uses: ingest_bars
SELECT
    symbol, date, (row_number() OVER series)::INTEGER AS bar_no, close,
    carried / nullif(lag(carried) OVER series, 0) - 1 AS daily_return
FROM (SELECT *, last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY date) AS carried FROM ingest_bars)
WINDOW series AS (PARTITION BY symbol ORDER BY date)
