-- uses: clean_features, score_articles
SELECT
    day.symbol, day.date, previous_date,
    count(article.date) AS article_count, coalesce(avg(article.sentiment_score), 0) AS sentiment_score
FROM (SELECT symbol, date, lag(date) OVER (PARTITION BY symbol ORDER BY date) AS previous_date FROM clean_features) day
LEFT JOIN score_articles article
    ON article.symbol = day.symbol AND article.date >= previous_date AND article.date < day.date
WHERE previous_date IS NOT NULL
GROUP BY day.symbol, day.date, previous_date
