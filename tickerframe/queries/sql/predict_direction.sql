-- uses: node_visits
SELECT
    model, symbol, date, label, sum(leaf_value) AS log_odds,
    1 / (1 + exp(-log_odds)) AS probability, (probability > 0.5)::INTEGER AS prediction
FROM node_visits
WHERE split = 'test' AND feature = 'leaf'
GROUP BY model, symbol, date, label
