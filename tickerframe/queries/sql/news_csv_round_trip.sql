SELECT symbol, date, coalesce(headline, '') AS headline, coalesce(summary, '') AS summary FROM news_articles
