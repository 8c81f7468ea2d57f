-- uses: score_articles
SELECT symbol, date, count(*) AS article_count, avg(sentiment_score) AS sentiment_score
FROM score_articles
GROUP BY symbol, date
