-- uses: whole_text_scores
SELECT symbol, date, count(*) AS article_count, avg(sentiment_score) AS sentiment_score
FROM whole_text_scores
GROUP BY symbol, date
