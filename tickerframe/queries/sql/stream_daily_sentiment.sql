-- uses: landed_scores
SELECT
    symbol, date, count(*) AS article_count, count(*) FILTER (fetched_at::DATE > date + 1) AS late_count,
    avg(sentiment_score) AS sentiment_score
FROM landed_scores
GROUP BY symbol, date
