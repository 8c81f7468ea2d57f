-- uses: clean_features, daily_sentiment
SELECT
    sector, date, count(*) AS stock_count, count(*) FILTER (daily_return > 0) AS up_count,
    avg(excess_return_sector) AS mean_excess_return, avg(beta_30_sector) AS mean_beta,
    count(sentiment_score) AS stocks_with_news, avg(sentiment_score) AS mean_sentiment
FROM clean_features JOIN sectors USING (symbol) LEFT JOIN daily_sentiment USING (symbol, date)
GROUP BY sector, date
