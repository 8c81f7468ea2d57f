-- uses: feature_values
WITH profiles AS (
    SELECT
        split, feature, count(*) AS row_count,
        avg(feature_value) AS mean_value, stddev_samp(feature_value) AS std_value,
        min(feature_value) AS min_value, max(feature_value) AS max_value,
        avg((abs(feature_value) <= 1e-9)::INTEGER) AS zero_share
    FROM feature_values
    WHERE feature != 'symbol_id'
    GROUP BY split, feature
)
SELECT own.*, (own.mean_value - train.mean_value) / train.std_value AS mean_shift
FROM profiles own
LEFT JOIN profiles train ON train.feature = own.feature AND train.split = 'train' AND train.std_value >= 1e-12
