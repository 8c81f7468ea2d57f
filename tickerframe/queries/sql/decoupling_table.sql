-- uses: clean_features
SELECT
    symbol, date, corr_30,
    CASE
        WHEN round(corr_30, 9) >= 0.5 THEN 'coupled'
        WHEN round(corr_30, 9) >= 0 THEN 'weak'
        WHEN round(corr_30, 9) < 0 THEN 'decoupled'
    END AS band
FROM clean_features
