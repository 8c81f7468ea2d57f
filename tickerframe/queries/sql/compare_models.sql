-- uses: feature_matrix, predict_direction
WITH test AS (SELECT * FROM feature_matrix WHERE split = 'test')
SELECT 'stored' AS kind, model, count(label) AS row_count, avg((prediction = label)::INTEGER) AS accuracy
FROM (SELECT DISTINCT model FROM model_trees) LEFT JOIN predict_direction USING (model)
GROUP BY model
UNION ALL
SELECT 'rule', 'reversal', count(*), avg(((daily_return_lag1 < 0) = (label = 1))::INTEGER) FROM test
UNION ALL
SELECT 'rule', 'sentiment', count(*), avg(((sentiment_score_lag1 > 1e-9) = (label = 1))::INTEGER) FROM test
UNION ALL
SELECT 'constant', 'random', count(*), 0.5::DOUBLE FROM test
