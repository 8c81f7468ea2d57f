-- uses: master_dataset
WITH variables AS (
    SELECT symbol, date, COLUMNS('_lag1$'), daily_return, (daily_return > 0)::DOUBLE AS label FROM master_dataset
    -- A row without values keeps every cell in the matrix of an empty table.
    UNION ALL BY NAME
    SELECT '' AS symbol, DATE '1970-01-01' AS date
),
cells AS (SELECT * FROM variables UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (symbol, date)))))
SELECT
    a.feature AS feature_a, b.feature AS feature_b, count(a.x) AS row_count,
    CASE WHEN max(a.x) - min(a.x) > 1e-12 AND max(b.x) - min(b.x) > 1e-12 THEN corr(a.x, b.x) END AS correlation
FROM cells a JOIN cells b USING (symbol, date)
GROUP BY a.feature, b.feature
