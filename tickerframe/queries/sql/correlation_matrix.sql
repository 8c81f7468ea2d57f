-- uses: clean_features
WITH cells AS (
    SELECT
        symbol, date,
        unnest(['daily_return', 'market_return', 'excess_return', 'volume', 'corr_30', 'beta_30']) AS feature,
        unnest([daily_return, market_return, excess_return, volume, corr_30, beta_30]) AS x
    FROM clean_features
),
pairs AS (
    SELECT symbol, a.feature AS feature_a, b.feature AS feature_b, a.x + 0 * b.x AS x, b.x + 0 * a.x AS y
    FROM cells a JOIN cells b USING (symbol, date)
)
SELECT
    symbol, feature_a, feature_b, count(x) AS pair_count,
    CASE WHEN max(x) - min(x) > 1e-12 AND max(y) - min(y) > 1e-12 THEN corr(x, y) END AS correlation
FROM pairs
GROUP BY symbol, feature_a, feature_b
