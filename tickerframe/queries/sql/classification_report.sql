-- uses: predict_direction
WITH classes AS (
    SELECT
        model, class::VARCHAR AS entry,
        coalesce(avg((label = class)::INTEGER) FILTER (prediction = class), 0) AS "precision",
        coalesce(avg((prediction = class)::INTEGER) FILTER (label = class), 0) AS recall,
        coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1,
        count(*) FILTER (label = class) AS support
    FROM (SELECT *, unnest([0, 1]) AS class FROM predict_direction)
    GROUP BY model, class
)
SELECT * FROM classes
UNION ALL
SELECT model, 'macro', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT FROM classes GROUP BY model
UNION ALL
SELECT
    model, 'weighted', weighted_avg("precision", support), weighted_avg(recall, support), weighted_avg(f1, support),
    sum(support)::BIGINT
FROM classes
GROUP BY model
