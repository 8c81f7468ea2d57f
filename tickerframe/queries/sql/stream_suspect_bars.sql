-- uses: suspect_bars, daily_returns
SELECT symbol, date, problem AS reason, flagged.close, high, low, open, volume, daily_return
FROM suspect_bars flagged JOIN daily_returns USING (symbol, date)
