"""Train one small boosted-tree model per stock.

Each group holds a fixed number of stocks with at most one row per day, so its size is bounded. A group's
models are trained together in shared arrays to amortise the overhead of each numpy call.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, count_if, expr, xxhash64

from tickerframe.functions.signals import predicted_class
from tickerframe.models import histograms
from tickerframe.models.forest import to_feature_matrix
from tickerframe.models.histograms import NUM_BINS
from tickerframe.models.tree_settings import BASELINE, TreeSettings
from tickerframe.operators.splits import TRAIN
from tickerframe.schemas import LAG_FEATURES

STOCKS_PER_GROUP = 16


def predict_per_symbol(
    matrix_df: DataFrame,
    settings: TreeSettings = BASELINE,
    features: tuple[str, ...] = LAG_FEATURES,
) -> DataFrame:
    """Fit a model on each stock's training rows and predict its test rows; stocks lacking either are skipped."""

    def fit_group(table: pa.Table) -> pa.Table:
        is_train = table["is_train"].to_numpy()
        probability = _fit_and_predict(
            to_feature_matrix(table.select(features).columns),
            table["label"].to_numpy().astype(np.uint8),
            np.unique(table["symbol_id"].to_numpy(), return_inverse=True)[1],
            is_train,
            table["row_hash"].to_numpy().view(np.uint64),
            settings,
        )
        output = table.select(["symbol", "date", "train_rows", "label"])
        return output.append_column("probability", pa.array(probability)).filter(
            ~is_train
        )

    symbol_window = Window.partitionBy("group", "symbol_id")
    spark = matrix_df.sparkSession
    # Fix the partition count: the data is small but compute-heavy, so AQE would coalesce too many partitions.
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return (
        matrix_df.withColumns(
            {
                "group": expr(f"symbol_id DIV {STOCKS_PER_GROUP}"),
                "label": col("label").cast("int"),
                "is_train": col("split") == TRAIN,
                "row_hash": xxhash64("symbol", "date"),
            }
        )
        .repartition(num_partitions, "group")
        .withColumns(
            {
                "train_rows": count_if("is_train").over(symbol_window),
                "all_rows": count("*").over(symbol_window),
            }
        )
        .filter("train_rows > 0 AND train_rows < all_rows")
        .groupBy("group")
        .applyInArrow(
            fit_group,
            "symbol string, date date, train_rows bigint, label int, probability double",
        )
        .withColumn("prediction", predicted_class(col("probability")))
    )


def _bin_per_symbol(
    values: np.ndarray, symbol_idx: np.ndarray, is_train: np.ndarray
) -> np.ndarray:
    """Bin each value by its midrank among the same stock's training values."""
    bins = np.empty(values.shape, np.uint8)
    for symbol_mask in (symbol_idx == idx for idx in range(symbol_idx.max() + 1)):
        for feature_values, feature_bins in zip(
            values[:, symbol_mask].round(9), bins, strict=True
        ):
            sorted_train = np.sort(feature_values[is_train[symbol_mask]])
            rank_sum = sorted_train.searchsorted(
                feature_values, "left"
            ) + sorted_train.searchsorted(feature_values, "right")
            feature_bins[symbol_mask] = np.minimum(
                rank_sum * NUM_BINS // (2 * len(sorted_train)), NUM_BINS - 1
            )
    return bins


def _fit_and_predict(
    values: np.ndarray,
    labels: np.ndarray,
    symbol_idx: np.ndarray,
    is_train: np.ndarray,
    row_hashes: np.ndarray,
    settings: TreeSettings,
) -> np.ndarray:
    """Fit one model per stock and return each row's predicted probability. Test rows have zero weight in training."""
    bins = _bin_per_symbol(values, symbol_idx, is_train)
    row_idx = np.arange(len(labels))
    train_counts = np.bincount(symbol_idx, is_train)
    positive_counts = np.bincount(symbol_idx, labels * is_train)
    margin = histograms.compute_initial_log_odds(positive_counts, train_counts)[
        symbol_idx
    ]
    for candidates, salt in zip(
        *histograms.sample_features_and_salts(settings, len(values)), strict=True
    ):
        is_sampled = is_train & histograms.is_row_sampled(
            row_hashes, salt, settings.row_share
        )
        grad_hess = (
            histograms.compute_gradients_and_hessians(margin, labels) * is_sampled
        )
        node = symbol_idx
        for depth in range(settings.max_depth):
            bin_offset, total_bins = (
                node * NUM_BINS,
                (len(train_counts) << depth) * NUM_BINS,
            )
            sums = np.stack(
                [
                    histograms.sum_by_index(
                        bin_offset + bins[feature], grad_hess, total_bins
                    )
                    for feature in candidates
                ]
            )
            splits = histograms.find_best_splits(
                sums.reshape(len(candidates), -1, NUM_BINS), settings
            )
            node = 2 * node + (
                bins[candidates[splits.slot][node], row_idx] > splits.cut[node]
            )
        margin += histograms.compute_leaf_values(splits.sides, settings).take(node)
    is_single_class = (positive_counts == 0) | (positive_counts == train_counts)
    return np.where(
        is_single_class[symbol_idx],
        (positive_counts / train_counts)[symbol_idx],
        1 / (1 + np.exp(-margin.astype(float))),
    )
