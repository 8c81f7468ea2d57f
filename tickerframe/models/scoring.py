"""Batch scoring and model diagnostics for boosted trees.

Rows are scored within their partitions. The diagnostics pre-aggregate each Arrow batch and let Spark
combine the results, so only partial aggregates are shuffled.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    explode,
    inline,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from tickerframe.functions.signals import predicted_class
from tickerframe.functions.stats import sigmoid, ratio_or_zero, round_for_comparison
from tickerframe.models.forest import LEAF, Forest, to_feature_matrix
from tickerframe.operators.frames import (
    create_local_dataframe,
    number_rows,
    union_by_name,
)
from tickerframe.schemas import FORECASTS, MODEL_FEATURES
from tickerframe.session import checkpoint


def log_odds(forest: Forest) -> Column:
    """Return the predicted log-odds of a price increase, computed from the model's feature columns."""

    @arrow_udf("double")
    def predict_log_odds(*columns: pa.Array) -> pa.Array:
        return pa.array(forest.log_odds(to_feature_matrix(columns)))

    return predict_log_odds(*forest.features)


def with_prediction(df: DataFrame) -> DataFrame:
    """Add ``probability`` and ``prediction`` columns derived from ``log_odds``."""
    probability = sigmoid(col("log_odds"))
    return df.withColumns(
        {"probability": probability, "prediction": predicted_class(probability)}
    )


def predict(df: DataFrame, forests: Mapping[str, Forest]) -> DataFrame:
    """Return each row once per ``model``, with ``log_odds``, ``probability`` and ``prediction`` added."""
    scores = array(
        *(struct(lit(name), log_odds(forest)) for name, forest in forests.items())
    )
    return with_prediction(
        df.select(
            "*", inline(scores.cast("array<struct<model: string, log_odds: double>>"))
        )
    )


def predict_with_assigned_model(
    df: DataFrame, forests: Mapping[str, Forest]
) -> DataFrame:
    """Score each row with the model named in its ``model`` column, dropping rows whose model is missing."""
    empty_df = df.limit(0).withColumn("log_odds", lit(0.0))
    scored_dfs = (
        df.filter(col("model") == name).withColumn("log_odds", log_odds(forests[name]))
        for name in forests
    )
    return with_prediction(union_by_name([empty_df, *scored_dfs]))


def forecast(
    next_day_features: DataFrame, forest: Forest, symbol_ids: DataFrame | None = None
) -> DataFrame:
    """Score one row per stock.

    If the ``symbol_ids`` used in training are given, stocks the model has never seen are dropped.
    Otherwise, ids are assigned as the master table would currently assign them.
    """
    if symbol_ids is None:
        indexed_df = number_rows(
            checkpoint(next_day_features), ["symbol"], "symbol_id"
        ).rows
    else:
        indexed_df = checkpoint(next_day_features.join(symbol_ids, "symbol"))
    return with_prediction(indexed_df.withColumn("log_odds", log_odds(forest))).select(
        *FORECASTS.names
    )


def _select_labelled_features(
    df: DataFrame, forests: Mapping[str, Forest], *extra_columns: str
) -> DataFrame:
    features = dict.fromkeys(
        name for forest in forests.values() for name in forest.features
    )
    return df.select("label", *extra_columns, *features)


def compute_boosting_curve(
    matrix_df: DataFrame, forests: Mapping[str, Forest]
) -> DataFrame:
    """Compute log loss and accuracy per model and ``split`` after each boosting round."""

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            splits = batch["split"].dictionary_encode()
            split_idx = splits.indices.to_numpy()
            is_positive = batch["label"].to_numpy() == 1
            row_counts, records = np.bincount(split_idx), []
            for name, forest in forests.items():
                margin = np.zeros(len(batch))
                values = to_feature_matrix(batch.select(forest.features).columns)
                for tree_count, leaves in enumerate(forest.leaves(values), start=1):
                    margin += forest.leaf_value.take(leaves)
                    loss = np.bincount(
                        split_idx,
                        np.logaddexp(0, np.where(is_positive, -margin, margin)),
                    )
                    num_correct = np.bincount(
                        split_idx, (1 / (1 + np.exp(-margin)) > 0.5) == is_positive
                    )
                    records += [
                        {
                            "model": name,
                            "split": split,
                            "tree_count": tree_count,
                            "sums": sums,
                        }
                        for split, *sums in zip(
                            splits.dictionary.to_pylist(),
                            loss,
                            num_correct,
                            row_counts,
                            strict=True,
                        )
                    ]
            if records:
                yield pa.RecordBatch.from_pylist(records)

    loss, num_correct, row_count = (F.sum(col("sums")[index]) for index in range(3))
    return (
        _select_labelled_features(matrix_df, forests, "split")
        .mapInArrow(
            aggregate_batches,
            "model string, split string, tree_count bigint, sums array<double>",
        )
        .groupBy("model", "split", col("tree_count").cast("int").alias("tree_count"))
        .agg(
            (loss / row_count).alias("log_loss"),
            (num_correct / row_count).alias("accuracy"),
        )
    )


def compute_node_stats(df: DataFrame, forests: Mapping[str, Forest]) -> DataFrame:
    """Return each node's parent and depth, the number of rows that reach it, and the fraction with label 1."""

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        label_counts = {
            name: np.zeros((len(forest.node_no), 2), np.int64)
            for name, forest in forests.items()
        }
        for batch in batches:
            labels = batch["label"].to_numpy()
            for name, forest in forests.items():
                for leaves in forest.leaves(
                    to_feature_matrix(batch.select(forest.features).columns)
                ):
                    np.add.at(label_counts[name].ravel(), 2 * leaves + labels, 1)
        for name, forest in forests.items():
            counts = label_counts[name]
            for splits in reversed(list(forest.splits_by_depth())):
                counts[splits] = counts[forest.children[splits]].sum(axis=1)
            columns = [
                [name] * len(counts),
                forest.tree_no,
                forest.node_no,
                counts.sum(axis=1),
                counts[:, 1],
            ]
            yield pa.record_batch(
                columns, names=["model", "tree_no", "node_no", "rows", "ups"]
            )

    node_keys = ["model", "tree_no", "node_no"]
    node_counts_df = (
        _select_labelled_features(df, forests)
        .mapInArrow(
            aggregate_batches,
            "model string, tree_no bigint, node_no bigint, rows bigint, ups bigint",
        )
        .groupBy(*node_keys)
        .agg(
            F.sum("rows").alias("row_count"),
            try_divide(F.sum("ups"), F.sum("rows")).alias("up_share"),
        )
    )
    nodes_df = create_local_dataframe(
        df.sparkSession,
        (
            (name, *node_info)
            for name, forest in forests.items()
            for node_info in _places(forest)
        ),
        "model string, tree_no bigint, node_no bigint, feature string, parent_no bigint, depth int",
    )
    return nodes_df.join(node_counts_df, node_keys, "left").fillna(0, "row_count")


def _places(forest: Forest) -> Iterator[tuple]:
    """Return a ``(tree_no, node_no, feature, parent_no, depth)`` tuple for each node."""
    parent_no = np.full_like(forest.node_no, -1)
    depth = np.zeros_like(forest.node_no)
    for level, splits in enumerate(forest.splits_by_depth()):
        parent_no[forest.children[splits]] = forest.node_no[splits, None]
        depth[forest.children[splits]] = level + 1
    feature = np.array([*forest.features, LEAF])[forest.feature]
    columns = forest.tree_no, forest.node_no, feature, parent_no, depth
    return zip(*(column.tolist() for column in columns), strict=True)


def compute_feature_importance(
    nodes_df: DataFrame, features: Sequence[str] = MODEL_FEATURES, rounded: bool = True
) -> DataFrame:
    """Compute each model's feature importances as mean gain per split, normalised to sum to 1.

    Ranks are ascending, with ties broken by name. If ``rounded``, importances are compared to nine decimals.
    """
    sort_key = round_for_comparison("importance") if rounded else "importance"
    gain_if_used = when(col("feature") == col("candidate"), col("gain"))
    mean_gain = ratio_or_zero(col("total_gain"), col("split_count"))
    model_window = Window.partitionBy("model")
    return (
        nodes_df.withColumn("candidate", explode(lit(list(features))))
        .groupBy("model", col("candidate").alias("feature"))
        .agg(
            count(gain_if_used).alias("split_count"),
            F.sum(gain_if_used).alias("total_gain"),
        )
        .fillna(0, "total_gain")
        .withColumn(
            "importance", ratio_or_zero(mean_gain, F.sum(mean_gain).over(model_window))
        )
        .withColumn(
            "ascending_rank",
            row_number().over(model_window.orderBy(sort_key, "feature")),
        )
    )
