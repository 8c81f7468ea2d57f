-- uses: market_pairs, rolling_market_stats
SELECT
    symbol, date, count(*) OVER (PARTITION BY symbol) AS row_count, daily_return,
    correlation AS corr_30, beta AS beta_30
FROM market_pairs JOIN rolling_market_stats USING (symbol, date)
WHERE window_rows = 30
QUALIFY date = max(date) OVER (PARTITION BY symbol)
