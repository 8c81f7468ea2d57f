"""A binary linear-chain conditional random field (CRF) whose features are encoded as one bitmask per position.

Bit 0 also selects which of two transition matrices scores the transition into a position.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tickerframe.llm.descent import minimise_with_adam

_MAX_FEATURES = 64

# Longer sequences are split into chunks of this length, so that training can be vectorised across all chunks.
_CHUNK_LENGTH = 48


@dataclass(frozen=True)
class Crf:
    """CRF parameters: feature weights for label 1, and transition scores indexed by matrix, previous and next label."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: Sequence[int]) -> list[bool]:
        """Return the most likely label sequence using Viterbi decoding. Ties resolve to label 1."""
        if not len(features):
            return []
        emissions = (_unpack_feature_bits(features) @ self.weights).tolist()
        matrices = self.transitions.tolist()
        best_0 = 0.0
        best_1 = emissions[0]
        backpointers = []
        for bits, emission in zip(features[1:], emissions[1:], strict=True):
            (trans_00, trans_01), (trans_10, trans_11) = matrices[bits & 1]
            backpointers.append(
                (
                    best_1 + trans_10 >= best_0 + trans_00,
                    best_1 + trans_11 >= best_0 + trans_01,
                )
            )
            best_0, best_1 = (
                max(best_0 + trans_00, best_1 + trans_10),
                max(best_0 + trans_01, best_1 + trans_11) + emission,
            )
        labels = [best_1 >= best_0]
        for previous_labels in reversed(backpointers):
            labels.append(previous_labels[labels[-1]])
        return labels[::-1]


def fit_crf(
    sequences: Sequence[tuple[Sequence[int], Sequence[bool]]],
    l2_penalty: float = 0.1,
    steps: int = 150,
) -> Crf:
    """Fit a CRF to (features, labels) sequences by maximising the L2-regularised conditional log-likelihood."""
    chunks = [
        (features[start : start + _CHUNK_LENGTH], labels[start : start + _CHUNK_LENGTH])
        for features, labels in sequences
        for start in range(0, len(features), _CHUNK_LENGTH)
    ]
    features, labels = np.zeros((2, _CHUNK_LENGTH, len(chunks)), np.int64)
    for i, (chunk_features, chunk_labels) in enumerate(chunks):
        features[: len(chunk_features), i], labels[: len(chunk_labels), i] = (
            chunk_features,
            chunk_labels,
        )
    mask = np.arange(_CHUNK_LENGTH)[:, None] < np.array(
        [len(chunk_features) for chunk_features, _ in chunks]
    )
    unique_features, inverse = np.unique(features, return_inverse=True)
    design_matrix = _unpack_feature_bits(unique_features)
    matrix_ids = features & 1
    observed_transitions = np.bincount(
        (4 * matrix_ids[1:] + 2 * labels[:-1] + labels[1:])[mask[1:]], minlength=8
    )

    def unpack_params(params: np.ndarray) -> Crf:
        return Crf(params[:_MAX_FEATURES], params[_MAX_FEATURES:].reshape(2, 2, 2))

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        model = unpack_params(params)
        marginals, expected_transitions = forward_backward(
            (design_matrix @ model.weights)[inverse],
            model.transitions,
            matrix_ids,
            mask,
        )
        residuals = np.bincount(
            inverse.ravel(), (marginals - labels).ravel(), len(unique_features)
        )
        return (
            np.append(
                residuals @ design_matrix,
                expected_transitions.ravel() - observed_transitions,
            )
            + l2_penalty * params
        )

    return unpack_params(
        minimise_with_adam(
            compute_gradient, np.zeros(_MAX_FEATURES + 8), steps, rate=0.3
        )
    )


def forward_backward(
    emissions: np.ndarray,
    transitions: np.ndarray,
    matrix_ids: np.ndarray,
    mask: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward on (position, sequence) arrays, returning label 1 marginals and expected transition counts."""
    factors = np.exp(transitions).transpose(1, 2, 0)[:, :, matrix_ids]
    factors[:, 1] *= np.exp(emissions)
    factors[:, :, ~mask] = 1
    forward, backward = np.ones((2, 2, *emissions.shape))
    forward[1, 0] = np.exp(emissions[0])
    for t in range(1, len(emissions)):
        alpha = (forward[:, None, t - 1] * factors[:, :, t]).sum(axis=0)
        forward[:, t] = alpha / alpha.sum(axis=0)
    for t in range(len(emissions) - 1, 0, -1):
        beta = (factors[:, :, t] * backward[:, t]).sum(axis=1)
        backward[:, t - 1] = beta / beta.sum(axis=0)

    unary_marginals = forward * backward
    pairwise_marginals = forward[:, None, :-1] * factors[:, :, 1:] * backward[:, 1:]
    pairwise_marginals *= mask[1:] / pairwise_marginals.sum(axis=(0, 1))
    expected_transitions = np.array(
        [
            (pairwise_marginals * (matrix_ids[1:] == matrix_id)).sum(axis=(2, 3))
            for matrix_id in (0, 1)
        ]
    )
    return unary_marginals[1] / unary_marginals.sum(axis=0) * mask, expected_transitions


def _unpack_feature_bits(features: Sequence[int]) -> np.ndarray:
    return np.unpackbits(
        np.array(features, "<i8").view(np.uint8), bitorder="little"
    ).reshape(-1, _MAX_FEATURES)
