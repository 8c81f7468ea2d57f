-- uses: flatten_news_responses, daily_sentiment
WITH landed AS (
    SELECT
        symbol, date, coalesce(headline, '') AS headline, coalesce(summary, '') AS summary, 'stored' AS origin, fetched_at
    FROM news_articles
    UNION ALL
    SELECT symbol, date, headline, summary, 'fetched', fetched_at
    FROM flatten_news_responses JOIN news_responses USING (response_id, symbol)
    WHERE symbol NOT IN (SELECT symbol FROM news_articles)
)
SELECT
    symbol, date, headline, summary, origin, fetched_at >= DATE '2025-10-01' AS is_new, sentiment_score AS day_sentiment
FROM landed JOIN daily_sentiment USING (symbol, date)
