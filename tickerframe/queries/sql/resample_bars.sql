-- uses: ingest_bars
SELECT
    symbol, bar_interval, period_start,
    arg_max(close, date) AS close, max(high) AS high, min(low) AS low, arg_min(open, date) AS open,
    try_cast(sum(volume) AS BIGINT) AS volume, count(*) AS bar_count
FROM (
    SELECT *, '1wk' AS bar_interval, date_trunc('week', date)::DATE AS period_start FROM ingest_bars
    UNION ALL
    SELECT *, '1mo', date_trunc('month', date)::DATE FROM ingest_bars
)
GROUP BY symbol, bar_interval, period_start
