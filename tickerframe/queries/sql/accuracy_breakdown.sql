-- uses: predict_direction
SELECT
    model, scope, segment,
    count(*) FILTER (prediction = 1 AND label = 1) AS true_up,
    count(*) FILTER (prediction = 1 AND label = 0) AS false_up,
    count(*) FILTER (prediction = 0 AND label = 0) AS true_down,
    count(*) FILTER (prediction = 0 AND label = 1) AS false_down,
    avg((prediction = label)::INTEGER) AS accuracy
FROM (
    SELECT
        *,
        unnest(['symbol', 'sector', 'month', 'all']) AS scope,
        unnest([symbol, sector, strftime(date, '%Y-%m'), '']) AS segment
    FROM predict_direction JOIN sectors USING (symbol)
)
GROUP BY model, scope, segment
