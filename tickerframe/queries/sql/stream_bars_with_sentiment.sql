-- uses: stream_ingest_bars, stream_daily_sentiment
SELECT symbol, date, close, coalesce(article_count, 0) AS article_count, coalesce(sentiment_score, 0) AS sentiment_score
FROM stream_ingest_bars LEFT JOIN stream_daily_sentiment USING (symbol, date)
WHERE symbol IN (SELECT symbol FROM tickers WHERE modelled)
