import random

import numpy as np
import pandas as pd
import pytest

from tests.comparison import assert_rows_equal
from tests.made_up import make_random_trees
from tickerframe.models import forest
from tickerframe.models.forest import (
    InvalidModelError,
    to_node_table,
    read_forest,
    read_forests,
)
from tickerframe.schemas import MODEL_FEATURES, MODEL_TREES


def split(node_no, left_no, right_no, feature="symbol_id"):
    return ("m", 0, node_no, feature, 1.0, left_no, right_no, 0.0, 1.0, 2)


def make_leaf_node(node_no, value=0.0):
    return ("m", 0, node_no, "leaf", 0.0, -1, -1, value, 0.0, 1)


@pytest.mark.parametrize(
    ("nodes", "complaint"),
    [
        (
            [split(0, 1, 2, "moon_phase"), make_leaf_node(1), make_leaf_node(2)],
            "unknown features",
        ),
        ([split(0, 1, 2), make_leaf_node(1)], "missing node 2"),
        (
            [split(0, 1, 2), make_leaf_node(1), split(2, 3, 0), make_leaf_node(3)],
            "cycle",
        ),
        ([split(0, 1, 1), make_leaf_node(1)], "two parents"),
        ([split(1, 2, 3), make_leaf_node(2), make_leaf_node(3)], "missing a root"),
        ([], "no model"),
    ],
)
def test_invalid_model_is_rejected(spark, nodes, complaint):
    with pytest.raises(InvalidModelError, match=complaint):
        read_forest(spark.createDataFrame(nodes, MODEL_TREES), "m")


def test_model_exceeding_max_nodes_is_rejected(spark, monkeypatch):
    monkeypatch.setattr(forest, "MAX_NODES", 2)
    with pytest.raises(InvalidModelError, match="more than 2 nodes"):
        read_forests(
            spark.createDataFrame(
                [split(0, 1, 2), make_leaf_node(1), make_leaf_node(2)], MODEL_TREES
            )
        )


def test_value_equal_to_threshold_goes_left(spark):
    nodes_df = spark.createDataFrame(
        [split(0, 7, 3), make_leaf_node(7, -1.0), make_leaf_node(3, 1.0)], MODEL_TREES
    )
    assert read_forest(nodes_df, "m", ["symbol_id"]).log_odds(
        np.array([[0.0, 1.0, 2.0]])
    ).tolist() == [-1, -1, 1]


@pytest.mark.parametrize("depth", [1, 6, 11])
def test_leaf_assignments_match_row_by_row_traversal(spark, depth):
    def find_leaf(node, row):
        while model.feature[node] >= 0:
            node = model.children[
                node, int(row[model.feature[node]] > model.threshold[node])
            ]
        return node

    nodes_pdf = pd.DataFrame(make_random_trees("m", 20, depth, random.Random(depth)))
    model = read_forest(
        spark.createDataFrame(nodes_pdf[MODEL_TREES.names], MODEL_TREES), "m"
    )
    values = np.random.default_rng(0).choice(
        model.threshold, (len(MODEL_FEATURES), 200)
    )
    values[:, :3] = np.nan, np.inf, -np.inf
    expected = [[find_leaf(root, row) for row in values.T] for root in model.roots]
    assert [leaves.tolist() for leaves in model.leaves(values)] == expected
    assert model.log_odds(values[:, :0]).shape == (0,)


def test_small_trees_reuse_identical_split_comparisons(spark):
    class ComparisonCountingArray(np.ndarray):
        def __gt__(self, other):
            comparison_sizes.append(self.size)
            return np.asarray(self) > other

    comparison_sizes = []
    stump = [split(0, 1, 2), make_leaf_node(1, -1.0), make_leaf_node(2, 1.0)]
    nodes_df = spark.createDataFrame(
        [("m", tree_no, *node[2:]) for tree_no in range(50) for node in stump],
        MODEL_TREES,
    )
    values = np.array([[0.0, 1.0, 2.0]]).view(ComparisonCountingArray)
    assert read_forest(nodes_df, "m", ["symbol_id"]).log_odds(values).tolist() == [
        -50,
        -50,
        50,
    ]
    assert sum(comparison_sizes) == 3


def test_node_table_round_trips(spark):
    nodes_pdf = pd.DataFrame(
        make_random_trees("a", 20, 6, random.Random(1))
        + make_random_trees("b", 2, 1, random.Random(2))
    )
    nodes_df = spark.createDataFrame(nodes_pdf[MODEL_TREES.names], MODEL_TREES)
    assert_rows_equal(
        to_node_table(spark, read_forests(nodes_df)), nodes_df, tolerance=0
    )
