WITH gains AS (
    SELECT model, feature, count(gain) AS split_count, coalesce(avg(gain), 0) AS mean_gain
    FROM (
        SELECT DISTINCT model, unnest([
            'volume_lag1', 'daily_return_lag1', 'market_return_lag1', 'excess_return_lag1',
            'corr_30_lag1', 'beta_30_lag1', 'sentiment_score_lag1', 'symbol_id'
        ]) AS feature
        FROM model_trees
    )
    LEFT JOIN model_trees USING (model, feature)
    GROUP BY model, feature
)
SELECT *, (row_number() OVER (PARTITION BY model ORDER BY round(importance, 9), feature))::INTEGER AS ascending_rank
FROM (
    SELECT
        model, feature, split_count,
        coalesce(mean_gain / nullif(sum(mean_gain) OVER (PARTITION BY model), 0), 0) AS importance
    FROM gains
)
