-- uses: both_splits
SELECT
    ordering, symbol, date, row_position,
    coalesce(list_filter(
        [0, 1, 2, 3, 4], lambda i: n - (5 - i) * (n // 6) <= row_position AND row_position < n - (4 - i) * (n // 6)
    )[1], -1) AS fold
FROM (SELECT *, count(*) OVER (PARTITION BY ordering) AS n FROM both_splits WHERE split = 'train')
