-- uses: clean_features
WITH grown AS (
    SELECT
        symbol, date, daily_return,
        daily_return - avg(daily_return) OVER (PARTITION BY symbol) AS deviation,
        product(1 + coalesce(daily_return, 0)) OVER (PARTITION BY symbol ORDER BY date) AS wealth
    FROM clean_features
)
SELECT
    symbol, count(daily_return) AS day_count, avg(daily_return) AS mean_return, stddev_samp(daily_return) AS volatility,
    CASE WHEN min(daily_return) < max(daily_return) THEN mean_return / volatility END AS sharpe_ratio,
    CASE WHEN min(daily_return) < max(daily_return)
        THEN avg(pow(deviation, 4)) / pow(avg(pow(deviation, 2)), 2) - 3 END AS excess_kurtosis,
    max(1 - wealth / peak) AS max_drawdown
FROM (SELECT *, greatest(max(wealth) OVER (PARTITION BY symbol ORDER BY date), 1) AS peak FROM grown)
GROUP BY symbol
