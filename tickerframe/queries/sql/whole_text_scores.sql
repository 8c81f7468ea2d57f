-- The word list's score of every article, read to its end.
-- uses: ingest_news
WITH articles AS MATERIALIZED (SELECT row_number() OVER () AS article_no, * FROM ingest_news),
counts AS (
    SELECT
        symbol, date, headline, summary,
        count(*) FILTER (polarity = 'positive') AS p, count(*) FILTER (polarity = 'negative') AS n
    FROM (SELECT *, lower(unnest(regexp_split_to_array(headline || ' ' || summary, '[^A-Za-z]+'))) AS word FROM articles)
    LEFT JOIN sentiment_words USING (word)
    GROUP BY article_no, symbol, date, headline, summary
)
SELECT symbol, date, headline, summary, sign(p - n) * (greatest(p, n) + 1) / (p + n + 2) AS sentiment_score FROM counts
