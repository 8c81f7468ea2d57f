-- Every node with its parent and the turns that lead to it from the root.
WITH RECURSIVE walk AS (
    SELECT
        *, -1::BIGINT AS parent_no,
        []::STRUCT(feature VARCHAR, threshold DOUBLE, goes_left BOOLEAN, share DOUBLE)[] AS turns
    FROM model_trees
    WHERE node_no = 0
    UNION ALL
    SELECT
        child.*, parent.node_no,
        list_append(parent.turns, {
            feature: parent.feature, threshold: parent.threshold,
            goes_left: child.node_no = parent.left_no, share: child.cover / parent.cover
        })
    FROM walk parent JOIN model_trees child USING (model, tree_no)
    WHERE parent.feature != 'leaf' AND child.node_no IN (parent.left_no, parent.right_no)
)
SELECT * FROM walk
