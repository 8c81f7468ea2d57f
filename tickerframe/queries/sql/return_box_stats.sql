-- uses: clean_features, return_fences
SELECT
    symbol, count(*) AS day_count, q1, median, q3,
    min(daily_return) FILTER (daily_return >= low_fence) AS lower_whisker,
    max(daily_return) FILTER (daily_return <= high_fence) AS upper_whisker,
    count(*) FILTER (daily_return < low_fence) AS low_outliers,
    count(*) FILTER (daily_return > high_fence) AS high_outliers
FROM clean_features JOIN return_fences USING (symbol)
WHERE daily_return IS NOT NULL
GROUP BY symbol, q1, median, q3
