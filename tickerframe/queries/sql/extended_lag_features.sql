-- uses: filled_rows
SELECT
    symbol, date,
    lag(sector_return) OVER series AS sector_return_lag1,
    lag(excess_return_sector) OVER series AS excess_return_sector_lag1,
    lag(corr_30_sector) OVER series AS corr_30_sector_lag1,
    lag(beta_30_sector) OVER series AS beta_30_sector_lag1,
    lag(daily_return, 1) OVER series AS daily_return_lag1,
    lag(daily_return, 2) OVER series AS daily_return_lag2,
    lag(daily_return, 3) OVER series AS daily_return_lag3,
    lag(sentiment_score, 1) OVER series AS sentiment_score_lag1,
    lag(sentiment_score, 2) OVER series AS sentiment_score_lag2,
    lag(sentiment_score, 3) OVER series AS sentiment_score_lag3,
    (daily_return > 0)::INTEGER AS label
FROM filled_rows
WINDOW series AS (PARTITION BY symbol ORDER BY date)
QUALIFY row_number() OVER series > 3
