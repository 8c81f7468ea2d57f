-- Every landed price line but the ticker rows, with its first unreadable cell and its typed values.
WITH landed AS (
    SELECT 'stock_bars' AS source_table, * FROM stock_bars
    UNION ALL BY NAME
    SELECT 'fund_bars' AS source_table, * FROM fund_bars
),
split AS (
    SELECT
        *,
        list_transform([close, high, low, open, volume], lambda cell: lower(trim(coalesce(cell, ''), ' '))) AS cells
    FROM landed
    WHERE trim(date, ' ') NOT IN ('', 'Ticker')
),
typed AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(trim(date, ' '), '\d{4}-\d{2}-\d{2}') THEN try_cast(date AS DATE) END AS day,
        list_transform(cells, lambda cell: cell IN ('', 'nan')) AS missing,
        list_transform(cells, lambda cell: CASE
            WHEN regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?') AND isfinite(try_cast(cell AS DOUBLE))
            THEN try_cast(cell AS DOUBLE)
        END) AS numbers,
        CASE WHEN numbers[5] = floor(numbers[5]) THEN try_cast(cells[5] AS BIGINT) END AS shares
    FROM split
)
SELECT
    *,
    CASE
        WHEN day IS NULL THEN 'date'
        WHEN numbers[1] IS NULL AND NOT missing[1] THEN 'close'
        WHEN numbers[2] IS NULL AND NOT missing[2] THEN 'high'
        WHEN numbers[3] IS NULL AND NOT missing[3] THEN 'low'
        WHEN numbers[4] IS NULL AND NOT missing[4] THEN 'open'
        WHEN shares IS NULL AND NOT missing[5] THEN 'volume'
    END AS bad_column
FROM typed
