-- uses: daily_returns
WITH fits AS (
    SELECT
        stock.symbol, fund.symbol AS best_sector,
        corr(stock.daily_return, fund.daily_return) AS correlation, count(*) AS pair_count
    FROM daily_returns stock JOIN daily_returns fund USING (date)
    WHERE stock.symbol IN (SELECT symbol FROM tickers WHERE modelled)
        AND fund.symbol IN (SELECT sector FROM sectors)
        AND stock.daily_return IS NOT NULL AND fund.daily_return IS NOT NULL
    GROUP BY stock.symbol, fund.symbol
    HAVING count(*) >= 30
        AND min(stock.daily_return) < max(stock.daily_return) AND min(fund.daily_return) < max(fund.daily_return)
)
SELECT fits.*, sector AS mapped_sector, coalesce(sector = best_sector, false) AS agrees
FROM fits LEFT JOIN sectors USING (symbol)
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY round(correlation, 9) DESC, best_sector) = 1
