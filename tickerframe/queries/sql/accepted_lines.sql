-- The readable lines of the funds and the listed stocks within the date range.
-- uses: typed_lines
SELECT *
FROM typed_lines
WHERE date >= DATE '2025-04-01' AND date < DATE '2026-03-31'
    AND (source_table = 'fund_bars' OR symbol IN (SELECT symbol FROM tickers))
