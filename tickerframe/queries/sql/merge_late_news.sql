-- uses: landed_scores
SELECT
    symbol, date, count(*) AS article_count, avg(sentiment_score) AS sentiment_score,
    CASE
        WHEN min(fetched_at) >= TIMESTAMP '2026-01-01' THEN 'inserted'
        WHEN max(fetched_at) < TIMESTAMP '2026-01-01' THEN 'kept'
        ELSE 'updated'
    END AS action
FROM landed_scores
GROUP BY symbol, date
