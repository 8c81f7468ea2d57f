"""Suffix arrays over word ids, with vectorised multi-pattern search."""

from collections.abc import Iterator

import numpy as np

# Marks the end of a text, or a word that appears in no pattern. It never matches anything, including itself.
SEPARATOR_ID = -1


def build_suffix_array(words: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in sorted order, excluding those that start with a separator.

    ``words`` must end with a separator. Uses prefix doubling: each pass sorts the suffixes that are still tied by
    twice as many words. Every separator has a unique rank, so ties are broken at the first separator.
    """
    rank = np.arange(len(words))
    suffixes = np.flatnonzero(words != SEPARATOR_ID)
    tied = np.arange(len(suffixes))
    keys = words[suffixes].astype(np.int64)
    prefix_length = 1
    while len(tied):
        order = np.argsort(keys)
        keys = keys[order]
        positions = suffixes[tied[order]]
        suffixes[tied] = positions
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        rank[positions] = len(words) + np.maximum.accumulate(
            np.where(is_group_start, tied, 0)
        )
        still_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        tied = tied[still_tied]
        positions = positions[still_tied]
        keys = rank[positions] * (2 * len(words)) + rank[positions + prefix_length]
        prefix_length *= 2
    return suffixes


def iter_prefix_matches(
    words: np.ndarray, suffixes: np.ndarray, patterns: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Binary-search the suffix array for every suffix of ``patterns``, extending the matches one word at a time.

    ``patterns`` must end with a separator. Yields ``length, starts, lows, highs`` for each length from 1 until no
    matches remain: the ``length`` words at each start in ``patterns`` occur at the positions ``suffixes[low:high]``.
    """
    starts = np.flatnonzero(patterns != SEPARATOR_ID)
    lows = np.zeros_like(starts)
    highs = np.full_like(starts, len(suffixes))
    length = 0
    while len(starts):
        targets = patterns[starts + length]
        shifted_words = words[length:]
        lows = _lower_bound(shifted_words, suffixes, lows, highs, targets)
        highs = _lower_bound(shifted_words, suffixes, lows, highs, targets + 1)
        has_match = (lows < highs) & (targets != SEPARATOR_ID)
        starts = starts[has_match]
        lows = lows[has_match]
        highs = highs[has_match]
        length = length + 1
        yield length, starts, lows, highs


def compute_match_lengths(words: np.ndarray, patterns: np.ndarray) -> np.ndarray:
    """Return, for each position in ``words``, the length of the longest match in ``patterns`` that starts there.

    Both arrays must end with a separator. In their combined suffix array, a suffix's longest match is the nearest
    pattern suffix before or after it, so long or repetitive matches cost no more than the sort itself.
    """
    combined = np.concatenate([words, patterns])
    suffixes = build_suffix_array(combined)
    is_pattern = suffixes >= len(words)
    pattern_suffixes = np.pad(
        suffixes[is_pattern], 1, constant_values=len(combined) - 1
    )
    predecessor_indices = np.zeros(len(words), np.int64)
    predecessor_indices[suffixes[~is_pattern]] = np.cumsum(is_pattern)[~is_pattern]
    return np.maximum(
        *(
            _compute_lcp_array(combined, pattern_suffixes[predecessor_indices + offset])
            for offset in (0, 1)
        )
    )


def _compute_lcp_array(words: np.ndarray, neighbours: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix and its neighbour.

    The LCP drops by at most one between consecutive positions, so each scan resumes from there (Kasai et al., 2001).
    """
    text = memoryview(words)
    lcp = 0
    lengths = np.zeros(len(neighbours), np.int64)
    for position, neighbour in enumerate(memoryview(neighbours)):
        while text[position + lcp] == text[neighbour + lcp] != SEPARATOR_ID:
            lcp += 1
        lengths[position], lcp = lcp, max(lcp - 1, 0)
    return lengths


def _lower_bound(
    words: np.ndarray,
    suffixes: np.ndarray,
    lows: np.ndarray,
    highs: np.ndarray,
    targets: np.ndarray,
) -> np.ndarray:
    """Return the first index in each suffix array range whose word is greater than or equal to its target."""
    lows, highs = lows.copy(), highs.copy()
    active = np.flatnonzero(lows < highs)
    while len(active):
        mids = (lows[active] + highs[active]) // 2
        is_below = words[suffixes[mids]] < targets[active]
        lows[active[is_below]] = mids[is_below] + 1
        highs[active[~is_below]] = mids[~is_below]
        active = active[lows[active] < highs[active]]
    return lows
