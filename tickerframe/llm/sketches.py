"""Shingling and fast similarity sketching (Dahlgaard, Knudsen and Thorup, 2017)."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from tickerframe.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    mix_hash64,
)
from tickerframe.llm.texts import Words

# Each sketch value stores its pass number in the high bits, so values from earlier passes always compare lower.
_VALUE_BITS = 48
_EMPTY_SLOT = np.iinfo(np.uint64).max


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as a flat array, along with per-text offsets.

    A text with fewer than ``width`` words has a single shingle, and a text with no words has none.
    """
    words = Words.of(texts)
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], width), 0)
    hashes = np.zeros(len(padded) - width, np.uint64)
    for position in range(width):
        hashes = mix_hash64(hashes + padded[position : position - width])
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    hashes = hashes[
        concat_ranges(words.bounds[:-1] + width * np.arange(len(texts)), counts)
    ]

    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first)
    return hashes[unique_indices[:-1]], np.searchsorted(unique_indices, offsets)


def compute_similarity_sketches(
    shingles: np.ndarray, offsets: np.ndarray, size: int
) -> np.ndarray:
    """Return a (sets, size) sketch matrix. Two sets match in a bin with probability equal to their Jaccard similarity.

    Each of the first ``size`` passes hashes every shingle to a bin and a value, and a bin keeps the minimum value
    from the earliest pass that hits it. Pass ``size + j`` sends all shingles to bin ``j``, which guarantees that
    every bin of a non-empty set is filled. A set is skipped once all its bins are full, which takes a single pass
    for large sets. The number of matching bins still satisfies Chernoff bounds, as with independent MinHash values.
    """
    counts = np.diff(offsets)
    sketches = np.full((len(counts), size), _EMPTY_SLOT)
    unfilled, passes_done = np.flatnonzero(counts), 0
    while len(unfilled):
        # Small sets need many passes, so run them in growing batches. Extra passes do not affect the result.
        passes = np.arange(
            passes_done,
            min(passes_done + 1 + passes_done // 2, 2 * size),
            dtype=np.uint64,
        )[:, None]
        hashes = mix_hash64(
            shingles[concat_ranges(offsets[unfilled], counts[unfilled])]
            + (passes + np.uint64(1)) * GOLDEN_GAMMA
        )
        values = passes << np.uint64(_VALUE_BITS) | hashes >> np.uint64(
            64 - _VALUE_BITS
        )
        bins = np.where(
            passes < size, hashes % np.uint64(size), passes % np.uint64(size)
        ).view(np.int64)
        np.minimum.at(
            sketches.ravel(),
            (unfilled[lengths_to_segment_ids(counts[unfilled])] * size + bins).ravel(),
            values.ravel(),
        )
        unfilled = unfilled[sketches[unfilled].max(axis=1) == _EMPTY_SLOT]
        passes_done = passes_done + len(passes)
    return sketches


def compute_band_hashes(sketches: np.ndarray, band_size: int) -> np.ndarray:
    """Return a (sets, bands) matrix with one LSH hash per ``band_size`` bins, salted so hashes differ across bands."""
    salted_hashes = mix_hash64(
        sketches + np.arange(sketches.shape[1], dtype=np.uint64) * GOLDEN_GAMMA
    )
    return salted_hashes.reshape(len(sketches), -1, band_size).sum(axis=2)
