-- uses: typed_lines
SELECT symbol, date, close, high, low, open, volume FROM typed_lines
