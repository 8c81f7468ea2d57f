-- The score of every stored article, of any symbol, with the time that it landed.
-- uses: text_scores
SELECT article_id, symbol, date, fetched_at, sentiment_score
FROM news_articles article
JOIN text_scores scored
    ON scored.headline = coalesce(article.headline, '') AND scored.summary = coalesce(article.summary, '')
