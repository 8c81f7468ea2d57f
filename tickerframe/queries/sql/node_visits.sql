-- Every node that each row of the feature matrix passes through.
-- uses: feature_matrix, feature_values
WITH RECURSIVE walk AS (
    SELECT symbol, date, label, split, model, tree_no, node_no FROM feature_matrix JOIN model_trees ON node_no = 0
    UNION ALL
    SELECT symbol, date, walk.label, walk.split, model, tree_no, if(feature_value <= threshold, left_no, right_no)
    FROM walk JOIN model_trees USING (model, tree_no, node_no) JOIN feature_values USING (symbol, date, feature)
)
SELECT walk.*, feature, leaf_value FROM walk JOIN model_trees USING (model, tree_no, node_no)
