-- uses: ingest_bars, clean_features
WITH stock_days AS (SELECT symbol, date FROM ingest_bars WHERE symbol IN (SELECT symbol FROM tickers WHERE modelled)),
market_days AS (SELECT date FROM ingest_bars WHERE symbol = 'MKT'),
spans AS (SELECT symbol, min(date) AS first_date, max(date) AS last_date FROM stock_days GROUP BY symbol)
SELECT symbol, date, if(date IN (SELECT date FROM market_days), 'sector_missing', 'market_missing') AS gap
FROM stock_days ANTI JOIN clean_features USING (symbol, date)
UNION ALL
SELECT symbol, date, 'stock_missing'
FROM (SELECT symbol, date FROM spans JOIN market_days ON date BETWEEN first_date AND last_date)
ANTI JOIN stock_days USING (symbol, date)
