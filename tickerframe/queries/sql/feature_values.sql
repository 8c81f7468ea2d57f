-- The feature matrix with one row per feature.
-- uses: feature_matrix
SELECT symbol, date, label, split, feature, feature_value::DOUBLE AS feature_value
FROM feature_matrix UNPIVOT (feature_value FOR feature IN (COLUMNS('_lag1$|symbol_id')))
