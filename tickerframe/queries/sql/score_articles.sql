-- uses: ingest_news, text_scores
SELECT symbol, date, scored_text, label, confidence, sentiment_score
FROM ingest_news JOIN text_scores USING (headline, summary)
