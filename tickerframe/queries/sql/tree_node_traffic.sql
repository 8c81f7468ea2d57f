-- uses: tree_paths, node_visits
SELECT
    model, tree_no, node_no, feature, parent_no, len(turns)::INTEGER AS depth,
    count(label) AS row_count, avg(label) AS up_share
FROM tree_paths
LEFT JOIN (SELECT model, tree_no, node_no, label FROM node_visits WHERE split = 'test') USING (model, tree_no, node_no)
GROUP BY ALL
