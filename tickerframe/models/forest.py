"""A serializable, array-based boosted-tree model, with conversion to and from node tables."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema

from tickerframe.schemas import MODEL_FEATURES, MODEL_TREES

LEAF = "leaf"
# Models are collected to the driver and sent to every task, so their size is capped at about 80 MB.
MAX_NODES = 1_000_000
_TREE_BATCH_SIZE = 16
# Up to this many nodes, evaluating every split of a tree on all rows is faster than per-row traversal.
_SMALL_TREE_NODES = 127
_MAX_CACHED_COMPARISONS = 1024


class InvalidModelError(ValueError):
    """Raised when a node table does not describe valid trees over the known features."""


@dataclass(frozen=True, eq=False)
class Forest:
    """The nodes of all trees, sorted by tree and node number, with one array per node table column.

    ``feature`` indexes ``features`` and is -1 for leaves. ``children`` holds the array indices of each
    node's left and right child. A leaf is its own child, so traversing past it is a no-op.
    """

    features: tuple[str, ...]
    tree_no: np.ndarray
    node_no: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    leaf_value: np.ndarray
    gain: np.ndarray
    cover: np.ndarray

    @property
    def roots(self) -> np.ndarray:
        """The index of each tree's root."""
        return np.flatnonzero(self.node_no == 0)

    def splits_by_depth(self) -> Iterator[np.ndarray]:
        """Yield the indices of the split nodes at each depth, starting from the roots."""
        nodes = self.roots
        while (splits := nodes[self.feature[nodes] >= 0]).size:
            yield splits
            nodes = self.children[splits].ravel()

    def leaves(self, feature_matrix: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each row's leaf index, one tree at a time. ``feature_matrix`` has shape (features, rows)."""
        _, node_counts = np.unique(self.tree_no, return_counts=True)
        return (
            self._leaves_by_split(feature_matrix)
            if all(node_counts <= _SMALL_TREE_NODES)
            else self._leaves_by_path(feature_matrix)
        )

    def _leaves_by_split(self, feature_matrix: np.ndarray) -> Iterator[np.ndarray]:
        """Evaluate splits bottom-up. Leaves get left-to-right uint8 ids, so a row that goes right takes the maximum."""
        feature = self.feature.tolist()
        threshold = self.threshold.tolist()
        children = self.children.tolist()

        @lru_cache(_MAX_CACHED_COMPARISONS)
        def goes_right(feature_idx: int, split_value: float) -> np.ndarray:
            return (feature_matrix[feature_idx] > split_value).view(np.uint8)

        for root in self.roots.tolist():
            reverse_postorder, node_stack = [], [root]
            while node_stack:
                reverse_postorder.append(node := node_stack.pop())
                if feature[node] >= 0:
                    node_stack += children[node]
            leaf_nodes, result_stack = [], []
            for node in reversed(reverse_postorder):
                if feature[node] < 0:
                    result_stack.append(
                        np.full(feature_matrix.shape[1], len(leaf_nodes), np.uint8)
                    )
                    leaf_nodes.append(node)
                else:
                    right = result_stack.pop()
                    right *= goes_right(feature[node], threshold[node])
                    np.maximum(result_stack[-1], right, out=result_stack[-1])
            yield np.take(leaf_nodes, result_stack.pop())

    def _leaves_by_path(self, feature_matrix: np.ndarray) -> Iterator[np.ndarray]:
        roots = self.roots
        num_rows = feature_matrix.shape[1]
        row_idx = np.arange(num_rows)
        feature_offsets = self.feature.clip(min=0) * num_rows
        for start in range(0, len(roots), _TREE_BATCH_SIZE):
            frontier = roots[start : start + _TREE_BATCH_SIZE]
            nodes = np.repeat(frontier[:, None], num_rows, axis=1)
            while (
                frontier := self.children[frontier[self.feature[frontier] >= 0]].ravel()
            ).size:
                goes_right = feature_matrix.take(
                    feature_offsets.take(nodes) + row_idx
                ) > self.threshold.take(nodes)
                nodes = self.children.take(2 * nodes + goes_right)
            yield from nodes

    def log_odds(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return each row's log-odds, the sum of its leaf values over all trees."""
        return sum(
            (self.leaf_value.take(leaves) for leaves in self.leaves(feature_matrix)),
            np.zeros(feature_matrix.shape[1]),
        )


def to_feature_matrix(columns: Sequence[pa.Array | pa.ChunkedArray]) -> np.ndarray:
    """Convert Arrow columns to a float64 matrix of shape (features, rows)."""
    return np.array(
        [column.to_numpy(zero_copy_only=False) for column in columns], dtype=np.float64
    )


def read_forests(
    nodes: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> dict[str, Forest]:
    """Read all models from a node table, keyed by name. Raises on unknown features, missing nodes or cycles."""
    table = nodes.limit(MAX_NODES + 1).toArrow()
    if table.num_rows > MAX_NODES:
        raise InvalidModelError(
            f"more than {MAX_NODES} nodes; read fewer models at a time"
        )
    table = table.sort_by([("tree_no", "ascending"), ("node_no", "ascending")])
    names = sorted(table["model"].unique().to_pylist())
    return {
        name: _build_forest(
            name, table.filter(pc.field("model") == name), tuple(features)
        )
        for name in names
    }


def read_forest(
    nodes: DataFrame, name: str, features: Sequence[str] = MODEL_FEATURES
) -> Forest:
    """Read the named model from a node table."""
    forests = read_forests(nodes.where(col("model") == name), features)
    if not forests:
        raise InvalidModelError(f"there is no model {name!r}")
    return forests[name]


def _build_forest(name: str, nodes: pa.Table, features: tuple[str, ...]) -> Forest:
    rows = nodes.select(
        ["tree_no", "node_no", "feature", "left_no", "right_no"]
    ).to_pylist()
    feature_indices = {LEAF: -1} | {
        feature: index for index, feature in enumerate(features)
    }
    if unknown := {row["feature"] for row in rows} - feature_indices.keys():
        raise InvalidModelError(
            f"model {name!r} splits on unknown features {sorted(unknown)}"
        )
    node_indices = {
        (row["tree_no"], row["node_no"]): index for index, row in enumerate(rows)
    }

    def get_child_index(row: dict, child_col: str) -> int:
        key = row["tree_no"], row["node_no" if row["feature"] == LEAF else child_col]
        if key not in node_indices:
            raise InvalidModelError(
                f"tree {key[0]} of model {name!r} is missing node {key[1]}"
            )
        return node_indices[key]

    passthrough_cols = (
        "tree_no",
        "node_no",
        "threshold",
        "leaf_value",
        "gain",
        "cover",
    )
    forest = Forest(
        features,
        feature=np.array([feature_indices[row["feature"]] for row in rows]),
        children=np.array(
            [
                (get_child_index(row, "left_no"), get_child_index(row, "right_no"))
                for row in rows
            ]
        ),
        **{column: nodes[column].to_numpy() for column in passthrough_cols},
    )
    visit_counts = (forest.node_no == 0).astype(int)
    for splits in forest.splits_by_depth():
        np.add.at(visit_counts, forest.children[splits], 1)
        if visit_counts.max() > 1:
            raise InvalidModelError(
                f"model {name!r} has a cycle or a node with two parents"
            )
    if not visit_counts.all():
        raise InvalidModelError(
            f"model {name!r} is missing a root, or has nodes that no root leads to"
        )
    return forest


def to_node_table(spark: SparkSession, forests: Mapping[str, Forest]) -> DataFrame:
    """Convert models to a node table. This is the inverse of ``read_forests``."""
    schema = to_arrow_schema(MODEL_TREES)
    batches = []
    for name, forest in forests.items():
        left_no, right_no = np.where(
            forest.feature >= 0, forest.node_no[forest.children.T], -1
        )
        columns = {
            **vars(forest),
            "model": [name] * len(forest.node_no),
            "feature": np.array([*forest.features, LEAF])[forest.feature],
            "left_no": left_no,
            "right_no": right_no,
        }
        batches.append(
            pa.record_batch([columns[column] for column in schema.names], schema=schema)
        )
    return spark.createDataFrame(
        pa.Table.from_batches(batches) if batches else schema.empty_table(), MODEL_TREES
    )
