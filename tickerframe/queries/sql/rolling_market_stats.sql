-- uses: market_pairs
WITH moments AS (
    SELECT
        symbol, date, window_rows,
        CASE WHEN count(daily_return + market_return) OVER recent = window_rows
            THEN covar_samp(daily_return, market_return) OVER recent END AS covariance,
        CASE WHEN count(market_return) OVER recent = window_rows
            THEN var_samp(market_return) OVER recent END AS market_variance,
        var_samp(daily_return) OVER recent AS own_variance
    FROM (SELECT *, unnest([20, 30, 50]) AS window_rows FROM market_pairs)
    WINDOW recent AS (PARTITION BY symbol, window_rows ORDER BY date ROWS window_rows - 1 PRECEDING)
)
SELECT
    * EXCLUDE (own_variance),
    covariance / nullif(sqrt(own_variance * market_variance), 0) AS correlation,
    covariance / nullif(market_variance, 0) AS beta
FROM moments
