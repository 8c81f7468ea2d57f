-- uses: parsed_responses
WITH slices AS (
    SELECT symbol, DATE '2025-04-01' + 7 * week::INTEGER AS from_date, from_date + 7 AS to_date
    FROM (SELECT symbol, unnest(range(52)) AS week FROM tickers WHERE modelled)
)
SELECT
    symbol, from_date, to_date, count(response_id) AS attempts,
    CASE
        WHEN symbol IN (SELECT symbol FROM news_articles) THEN 'cached'
        WHEN count(items) > 0 THEN 'answered'
        WHEN count(response_id) > 0 THEN 'failed'
        ELSE 'missing'
    END AS state
FROM slices LEFT JOIN parsed_responses USING (symbol, from_date, to_date)
GROUP BY symbol, from_date, to_date
