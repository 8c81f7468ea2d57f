-- uses: both_splits
WITH members AS (
    SELECT ordering, symbol, date, label, shared, unnest([split, 'all']) AS split
    FROM (SELECT *, count(DISTINCT split) OVER (PARTITION BY ordering, date) = 2 AS shared FROM both_splits)
)
SELECT
    ordering, split, count(symbol) AS row_count, count(DISTINCT symbol) AS symbol_count,
    count(DISTINCT date) AS date_count, min(date) AS first_date, max(date) AS last_date, avg(label) AS up_share,
    count(DISTINCT date) FILTER (shared) AS shared_dates
FROM (SELECT ordering, unnest(['train', 'test', 'all']) AS split FROM (VALUES ('time'), ('symbol')) orderings(ordering))
LEFT JOIN members USING (ordering, split)
GROUP BY ordering, split
