-- The word list's verdict on every distinct headline and summary.
-- uses: news_csv_round_trip, flatten_news_responses
WITH texts AS (
    SELECT headline, summary, substring(headline || '. ' || summary, 1, 512) AS scored_text
    FROM (SELECT headline, summary FROM news_csv_round_trip UNION SELECT headline, summary FROM flatten_news_responses)
),
counts AS (
    SELECT
        headline, summary, scored_text,
        count(*) FILTER (polarity = 'positive') AS p, count(*) FILTER (polarity = 'negative') AS n
    FROM (SELECT *, lower(unnest(regexp_split_to_array(scored_text, '[^A-Za-z]+'))) AS word FROM texts)
    LEFT JOIN sentiment_words USING (word)
    GROUP BY headline, summary, scored_text
)
SELECT
    headline, summary, scored_text,
    CASE WHEN p > n THEN 'positive' WHEN p < n THEN 'negative' ELSE 'neutral' END AS label,
    (greatest(p, n) + 1) / (p + n + 2) AS confidence,
    sign(p - n) * confidence AS sentiment_score
FROM counts
