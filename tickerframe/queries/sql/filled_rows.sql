-- The clean rows with their day's sentiment, and 0 for every missing number.
-- uses: clean_features, daily_sentiment
SELECT symbol, date, coalesce(COLUMNS(* EXCLUDE (symbol, date, article_count)), 0)
FROM (SELECT * FROM clean_features LEFT JOIN daily_sentiment USING (symbol, date))
