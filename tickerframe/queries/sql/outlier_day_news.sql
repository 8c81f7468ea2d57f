-- uses: clean_features, return_fences, score_articles
WITH outliers AS (
    SELECT symbol, date, daily_return, lag(date, 1, date) OVER (PARTITION BY symbol ORDER BY date) AS since
    FROM clean_features JOIN return_fences USING (symbol)
    QUALIFY daily_return NOT BETWEEN low_fence AND high_fence
)
SELECT
    day.symbol, day.date, daily_return, count(article.date) OVER (PARTITION BY day.symbol, day.date) AS article_count,
    scored_text AS top_text, sentiment_score AS top_score
FROM outliers day
LEFT JOIN score_articles article ON article.symbol = day.symbol AND article.date BETWEEN since AND day.date
QUALIFY row_number() OVER (
    PARTITION BY day.symbol, day.date ORDER BY round(abs(sentiment_score), 9) DESC, article.date DESC, scored_text
) = 1
