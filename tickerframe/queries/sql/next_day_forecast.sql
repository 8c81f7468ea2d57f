-- uses: master_dataset, tree_paths
WITH latest AS (
    SELECT
        symbol, date AS as_of_date, date < max(date) OVER () AS stale,
        MAP {
            'volume_lag1': volume, 'daily_return_lag1': daily_return, 'market_return_lag1': market_return,
            'excess_return_lag1': excess_return, 'corr_30_lag1': corr_30, 'beta_30_lag1': beta_30,
            'sentiment_score_lag1': sentiment_score, 'symbol_id': symbol_id
        } AS features
    FROM master_dataset
    QUALIFY date = max(date) OVER (PARTITION BY symbol)
)
SELECT
    symbol, as_of_date, 1 / (1 + exp(-sum(leaf_value))) AS probability,
    (probability > 0.5)::INTEGER AS prediction, stale
FROM latest
JOIN (SELECT * FROM tree_paths WHERE model = 'tuned' AND feature = 'leaf')
    ON len(list_filter(turns, lambda turn: (features[turn.feature] <= turn.threshold) != turn.goes_left)) = 0
GROUP BY symbol, as_of_date, stale
