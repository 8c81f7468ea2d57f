-- uses: node_visits
SELECT
    model, split, tree_count,
    avg(-ln(if(label = 1, probability, 1 - probability))) AS log_loss,
    avg(((probability > 0.5) = (label = 1))::INTEGER) AS accuracy
FROM (
    SELECT
        model, split, label, (row_number() OVER trees)::INTEGER AS tree_count,
        1 / (1 + exp(-sum(leaf_value) OVER trees)) AS probability
    FROM node_visits
    WHERE feature = 'leaf'
    WINDOW trees AS (PARTITION BY model, symbol, date ORDER BY tree_no)
)
GROUP BY model, split, tree_count
