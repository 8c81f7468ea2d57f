-- uses: clean_features
WITH numbered AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS from_end FROM clean_features),
decoupled AS (
    SELECT *, from_end + row_number() OVER (PARTITION BY symbol ORDER BY date) AS episode
    FROM numbered
    WHERE round(corr_30, 9) < 0
)
SELECT
    symbol, min(date) AS start_date, max(date) AS end_date, count(*) AS row_count,
    min(corr_30) AS min_corr, avg(excess_return) AS mean_excess_return, min(from_end) = 1 AS ongoing
FROM decoupled
GROUP BY symbol, episode
