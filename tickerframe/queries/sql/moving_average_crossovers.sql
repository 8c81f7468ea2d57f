-- uses: price_chart_table
SELECT symbol, date, if(ma_20 > ma_50, 'above', 'below') AS side, close, ma_20, ma_50
FROM price_chart_table
WHERE abs(ma_20 - ma_50) > 1e-9
QUALIFY (ma_20 > ma_50) != lag(ma_20 > ma_50) OVER (PARTITION BY symbol ORDER BY date)
