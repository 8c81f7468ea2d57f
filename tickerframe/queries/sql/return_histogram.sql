-- uses: clean_features
WITH ranged AS (
    SELECT symbol, daily_return, min(daily_return) OVER stock AS lo, max(daily_return) OVER stock AS hi
    FROM clean_features
    WHERE daily_return IS NOT NULL
    WINDOW stock AS (PARTITION BY symbol)
),
binned AS (
    SELECT *, if(lo = hi, 1, least(floor(round(100 * (daily_return - lo) / (hi - lo), 9)) + 1, 100))::INTEGER AS bin_no
    FROM ranged
)
SELECT
    symbol, bin_no, lo + (bin_no - 1) * (hi - lo) / 100 AS bin_low, lo + bin_no * (hi - lo) / 100 AS bin_high,
    count(*) AS day_count
FROM binned
GROUP BY symbol, bin_no, lo, hi
