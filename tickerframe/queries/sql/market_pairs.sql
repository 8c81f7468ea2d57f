-- The modelled stocks' returns beside the market's, on the days that both have.
-- uses: daily_returns
SELECT stock.symbol, stock.date, stock.daily_return, market.daily_return AS market_return
FROM daily_returns stock
JOIN daily_returns market ON market.symbol = 'MKT' AND market.date = stock.date
WHERE stock.symbol IN (SELECT symbol FROM tickers WHERE modelled)
