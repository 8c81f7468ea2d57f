-- uses: master_dataset
WITH toned AS (
    SELECT *, CASE
        WHEN sentiment_score_lag1 > 1e-9 THEN 'positive'
        WHEN sentiment_score_lag1 < -1e-9 THEN 'negative'
        ELSE 'neutral'
    END AS tone
    FROM master_dataset JOIN sectors USING (symbol)
)
SELECT
    if(grouping(toned.sector) = 1, 'all', 'sector') AS scope, coalesce(toned.sector, '') AS sector, tone,
    count(*) AS row_count, avg((daily_return > 0)::INTEGER) AS up_rate,
    avg(daily_return) AS mean_return, avg(excess_return) AS mean_excess_return
FROM toned
GROUP BY GROUPING SETS ((toned.sector, tone), (tone))
