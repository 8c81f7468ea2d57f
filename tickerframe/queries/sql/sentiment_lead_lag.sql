-- uses: clean_features, daily_sentiment
WITH lagged AS (
    SELECT symbol, lag_rows, daily_return, lag(sentiment_score, lag_rows) OVER series AS score
    FROM (SELECT *, unnest([0, 1, 2, 3, 4, 5]) AS lag_rows FROM clean_features)
    LEFT JOIN daily_sentiment USING (symbol, date)
    WINDOW series AS (PARTITION BY symbol, lag_rows ORDER BY date)
)
SELECT
    symbol, lag_rows, count(x) AS pair_count,
    CASE WHEN max(x) - min(x) > 1e-12 AND max(y) - min(y) > 1e-12 THEN corr(x, y) END AS correlation
FROM (SELECT *, daily_return + 0 * score AS x, score + 0 * daily_return AS y FROM lagged)
GROUP BY symbol, lag_rows
