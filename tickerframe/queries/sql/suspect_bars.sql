-- uses: ingest_bars, daily_returns
WITH problems AS (
    SELECT symbol, date, 'price_not_positive' AS problem
    FROM ingest_bars
    WHERE close <= 0 OR high <= 0 OR low <= 0 OR open <= 0
    UNION ALL
    SELECT symbol, date, 'outside_range'
    FROM ingest_bars
    WHERE low > high OR close > high OR open > high OR close < low OR open < low
    UNION ALL
    SELECT symbol, date, 'negative_volume' FROM ingest_bars WHERE volume < 0
    UNION ALL
    SELECT symbol, date, 'jump' FROM daily_returns WHERE round(abs(daily_return), 9) > 0.5
)
SELECT * FROM problems JOIN ingest_bars USING (symbol, date)
