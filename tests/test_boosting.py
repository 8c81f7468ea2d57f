import numpy as np
import pandas as pd
import pytest

from tests.comparison import assert_rows_equal
from tests.made_up import make_feature_matrix
from tickerframe.models.histograms import L2_REGULARIZATION
from tickerframe.models.per_symbol import predict_per_symbol
from tickerframe.operators.splits import split_by_time
from tickerframe.schemas import MODEL_FEATURES

TRAIN_FILTER = "split = 'train'"


@pytest.fixture(scope="module")
def matrix(spark):
    return split_by_time(
        spark.createDataFrame(make_feature_matrix(symbols=20, days=300)).checkpoint()
    )


@pytest.fixture(scope="module")
def rows(matrix):
    return matrix.rows.toPandas()


def to_feature_array(pdf, features=MODEL_FEATURES):
    return np.ascontiguousarray(pdf[list(features)].to_numpy(float).T)


def log_loss(log_odds, labels):
    return np.logaddexp(0, np.where(labels, -log_odds, log_odds)).mean()


def reference_boosting(values, labels, thresholds, settings):
    """Fit trees sequentially, trying every threshold at each node, and return the training rows' log-odds."""

    def node_score(indices):
        return gradient[indices].sum() ** 2 / (
            hessian[indices].sum() + L2_REGULARIZATION
        )

    def grow_tree(indices, depth):
        right_masks = [
            feature_values[indices] > threshold
            for feature_values, threshold in candidates
            if depth < settings.max_depth
        ]
        splits = [(indices[~mask], indices[mask]) for mask in right_masks]
        splits = [
            split
            for split in splits
            if min(hessian[child].sum() for child in split)
            >= settings.min_leaf_rows / 4
        ]
        best_split = max(
            splits, key=lambda split: sum(map(node_score, split)), default=()
        )
        if sum(map(node_score, best_split)) > node_score(indices):
            for child in best_split:
                grow_tree(child, depth + 1)
        else:
            margin[indices] -= (
                settings.learning_rate
                * gradient[indices].sum()
                / (hessian[indices].sum() + L2_REGULARIZATION)
            )

    candidates = [
        (feature_values, threshold)
        for feature_values, feature_thresholds in zip(values, thresholds, strict=True)
        for threshold in feature_thresholds
    ]
    margin = np.full(len(labels), np.log(labels.mean() / (1 - labels.mean())))
    for _ in range(settings.tree_count):
        probability = 1 / (1 + np.exp(-margin))
        gradient, hessian = probability - labels, probability * (1 - probability)
        grow_tree(np.arange(len(labels)), 0)
    return margin


def test_per_symbol_models_fit_only_their_own_training_rows(spark, matrix, rows):
    predictions = predict_per_symbol(matrix.rows).toPandas()
    assert (len(predictions), set(predictions.train_rows)) == (1200, {240})
    test_rows = rows.query("split == 'test'")
    baseline_accuracy = ((test_rows.sentiment_score_lag1 > 0) == test_rows.label).mean()
    assert (
        predictions.prediction == predictions.label
    ).mean() > baseline_accuracy - 0.08

    # S003's training rows are unchanged. S000 has a single class, S001 has no training rows and S002 has no test rows.
    modified_rows = rows[
        (rows.symbol_id < 4)
        & ~(rows.symbol + rows.split).isin(["S001train", "S002test"])
    ].copy()
    modified_rows.loc[
        (modified_rows.symbol == "S000") | (modified_rows.split == "test"), "label"
    ] = 1
    new_predictions = predict_per_symbol(
        spark.createDataFrame(modified_rows, matrix.rows.schema)
    ).toPandas()
    assert set(new_predictions.symbol) == {"S000", "S003"}
    assert set(new_predictions.query("symbol == 'S000'").probability) == {1.0}
    assert_rows_equal(
        *(
            pdf.query("symbol == 'S003'").drop(columns="label")
            for pdf in (new_predictions, predictions)
        ),
        tolerance=0
    )
