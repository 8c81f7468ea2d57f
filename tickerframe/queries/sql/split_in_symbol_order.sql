-- uses: master_dataset
SELECT
    symbol, date, row_number() OVER (ORDER BY symbol, date) - 1 AS row_position, (daily_return > 0)::INTEGER AS label,
    if(row_position < (count(*) OVER () * 4) // 5, 'train', 'test') AS split
FROM master_dataset
