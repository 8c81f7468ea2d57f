-- Each stock's quartiles of daily return, and the fences beyond which a return is an outlier.
-- uses: clean_features
SELECT
    symbol,
    quantile_cont(daily_return, 0.25) AS q1,
    quantile_cont(daily_return, 0.5) AS median,
    quantile_cont(daily_return, 0.75) AS q3,
    q1 - 1.5 * (q3 - q1) AS low_fence,
    q3 + 1.5 * (q3 - q1) AS high_fence
FROM clean_features
GROUP BY symbol
