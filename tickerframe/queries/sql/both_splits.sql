-- Every master row with its position and split under each ordering.
-- uses: feature_matrix, split_in_symbol_order
SELECT 'time' AS ordering, symbol, date, rank() OVER (ORDER BY date) - 1 AS row_position, label, split
FROM feature_matrix
UNION ALL
SELECT 'symbol', * FROM split_in_symbol_order
