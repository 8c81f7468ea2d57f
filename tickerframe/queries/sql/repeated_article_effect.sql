-- uses: whole_text_scores
SELECT
    symbol, date, count(*) AS landed_count, count(DISTINCT (headline, summary)) AS distinct_count,
    avg(sentiment_score) AS landed_score, weighted_avg(sentiment_score, 1 / landings) AS distinct_score
FROM (SELECT *, count(*) OVER (PARTITION BY symbol, date, headline, summary) AS landings FROM whole_text_scores)
GROUP BY symbol, date
HAVING max(landings) > 1
