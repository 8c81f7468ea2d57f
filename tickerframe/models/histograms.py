"""Numerical routines for the small per-symbol models: second-order boosting on binned features, within one task.

A row's gradient and Hessian are packed into the real and imaginary parts of a complex number, so one
scatter-add sums both. They are quantized to a fixed grid, which makes every sum exact: the model does
not depend on partitioning, row order or task retries.
"""

from typing import NamedTuple

import numpy as np

from tickerframe.models.tree_settings import TreeSettings

NUM_BINS = 32
# L2 penalty on leaf values.
L2_REGULARIZATION = 1.0
# Sentinel threshold that no bin exceeds, so a node that does not split sends all rows left.
NO_SPLIT = NUM_BINS

_QUANTIZATION_SCALE = np.float32(2**16)
_MIN_GAIN = 1e-6
# Hessian of a row with predicted probability 0.5.
_ROW_WEIGHT = 0.25


class Splits(NamedTuple):
    """Best split per node: histogram feature index, threshold bin, gain and each child's gradient and Hessian sums."""

    slot: np.ndarray
    cut: np.ndarray
    gain: np.ndarray
    sides: np.ndarray


def sample_features_and_salts(
    settings: TreeSettings, feature_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample each tree's features and row-sampling salt. Adding trees does not change the earlier samples."""
    feature_rng, row_rng = np.random.default_rng(settings.seed).spawn(2)
    features_per_tree = max(1, int(settings.feature_share * feature_count))
    features = feature_rng.random((settings.tree_count, feature_count)).argsort()[
        :, :features_per_tree
    ]
    return (
        np.sort(features),
        row_rng.integers(2**63, size=settings.tree_count, dtype=np.uint64) * 2 + 1,
    )


def is_row_sampled(
    row_hashes: np.ndarray, salts: np.ndarray, sample_fraction: float
) -> np.ndarray:
    """Return whether each row is in a tree's subsample, determined only by the row's hash and the tree's salt."""
    return row_hashes * salts <= int(sample_fraction * 2**64) - 1


def compute_initial_log_odds(
    positive_count: np.ndarray | int, row_count: np.ndarray | int
) -> np.ndarray:
    """Return the log-odds of the positive rate, clipped to stay finite."""
    positive_rate = np.clip(positive_count / row_count, 1e-6, 1 - 1e-6)
    return np.log(positive_rate / (1 - positive_rate)).astype(np.float32)


def compute_gradients_and_hessians(
    margin: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return the gradient and Hessian of the log loss at the given log-odds, packed as complex numbers."""
    probability = 0.5 + 0.5 * np.tanh(0.5 * margin)
    grad_hess = np.empty(len(margin), np.complex128)
    grad_hess.real = (
        np.rint((probability - labels) * _QUANTIZATION_SCALE) / _QUANTIZATION_SCALE
    )
    grad_hess.imag = (
        np.rint(probability * (1 - probability) * _QUANTIZATION_SCALE)
        / _QUANTIZATION_SCALE
    )
    return grad_hess


def sum_by_index(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Scatter-add ``values`` at ``indices`` into an array of length ``size``."""
    sums = np.zeros(size, values.dtype)
    np.add.at(sums, indices.ravel(), values.ravel())
    return sums


def compute_leaf_values(sums: np.ndarray, settings: TreeSettings) -> np.ndarray:
    """Return the regularized Newton step for each gradient and Hessian sum, scaled by the learning rate."""
    return (
        -settings.learning_rate * sums.real / (sums.imag + L2_REGULARIZATION)
    ).astype(np.float32)


def find_best_splits(histograms: np.ndarray, settings: TreeSettings) -> Splits:
    """Find the split with the highest gain for each node. ``histograms`` has shape (features, nodes, bins)."""

    def compute_loss_reduction(sums: np.ndarray) -> np.ndarray:
        return sums.real**2 / (2 * (sums.imag + L2_REGULARIZATION))

    node_count = histograms.shape[1]
    left = histograms.cumsum(axis=2).transpose(1, 0, 2).reshape(node_count, -1)
    total = left[:, -1]
    right = total[:, None] - left
    is_valid = np.minimum(left.imag, right.imag) >= _ROW_WEIGHT * settings.min_leaf_rows
    split_scores = (
        compute_loss_reduction(left) + compute_loss_reduction(right)
    ) * is_valid
    best_idx = np.arange(node_count), split_scores.argmax(axis=1)
    gain = split_scores[best_idx] - compute_loss_reduction(total)
    should_split = gain > _MIN_GAIN
    left_sums = np.where(should_split, left[best_idx], total)
    feature_idx, split_bin = np.divmod(best_idx[1], NUM_BINS)
    split_bin = np.where(should_split, split_bin, NO_SPLIT).astype(np.uint8)
    return Splits(
        feature_idx,
        split_bin,
        np.where(should_split, gain, 0.0),
        np.stack([left_sums, total - left_sums], axis=1),
    )
