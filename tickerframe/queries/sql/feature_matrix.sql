-- uses: master_dataset
SELECT
    symbol, date, COLUMNS('_lag1$'), symbol_id, (daily_return > 0)::INTEGER AS label,
    if(rank() OVER (ORDER BY date) - 1 < (count(*) OVER () * 4) // 5, 'train', 'test') AS split
FROM master_dataset
