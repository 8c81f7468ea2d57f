-- uses: clean_features, ingest_news
WITH calendars AS (
    SELECT symbol, count(date) AS trading_days, list(date) AS days, min(date) AS first_date, max(date) AS last_date
    FROM tickers LEFT JOIN clean_features USING (symbol)
    WHERE modelled
    GROUP BY symbol
)
SELECT
    symbol, trading_days,
    count(DISTINCT date) FILTER (list_contains(days, date)) AS days_with_news,
    count(date) AS article_count,
    count(date) FILTER (list_contains(days, date)) AS matched_articles,
    count(date) FILTER (date BETWEEN first_date AND last_date) - matched_articles AS between_articles,
    article_count - matched_articles - between_articles AS outside_articles,
    days_with_news / nullif(trading_days, 0) AS coverage
FROM calendars LEFT JOIN ingest_news USING (symbol)
GROUP BY symbol, trading_days
