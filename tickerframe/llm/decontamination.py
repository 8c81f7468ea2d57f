"""Benchmark contamination detection in training documents, using one suffix array per corpus shard."""

import math
from functools import partial, reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_max,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    greatest,
    lit,
    octet_length,
    pmod,
    size,
    struct,
    transform,
    xxhash64,
)

from tickerframe.llm.arrays import to_list_array, lengths_to_segment_ids, concat_ranges
from tickerframe.llm.suffix_arrays import (
    SEPARATOR_ID,
    iter_prefix_matches,
    compute_match_lengths,
    build_suffix_array,
)
from tickerframe.llm.texts import (
    PUNCTUATION_SPLIT_TABLE,
    Words,
    map_texts,
    text_or_empty,
)
from tickerframe.session import materialize_as_parquet

WINDOW_WORDS = 13
CONTAMINATION_THRESHOLD_PERCENT = 5

# Approximate bytes of benchmark text broadcast per pass; a larger benchmark takes several passes over the corpus.
PASS_BYTES = 8 << 20
_SHARD_BYTES = 4 << 20

_MATCHES_SCHEMA = "array<struct<start long, end long>>"
_SEARCH_RESULT_SCHEMA = (
    f"struct<n_words long, matches {_MATCHES_SCHEMA}, item_ids array<string>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    percent: int = CONTAMINATION_THRESHOLD_PERCENT,
) -> DataFrame:
    """Find verbatim passages of the ``benchmark`` (``item_id``, ``text``) in every document.

    Text is tokenised on non-alphanumeric ASCII characters, and A-Z is lower-cased. Each task splits its documents
    into shards, builds a suffix array per shard and searches it for every suffix of every item. A match must span at
    least ``window`` words and is then extended to its full length; a shorter item must match in full. The corpus is
    never shuffled, and the runtime is nearly linear even when very long or repetitive items are copied in full.

    Returns one row per input row:

    * ``doc_id`` and ``n_words``;
    * ``matches``: the maximal matches (not contained in any other), as word offsets ``start`` and ``end`` (exclusive);
    * ``longest_match`` and ``n_hit``: the word count of the longest match, and the number of words in any match;
    * ``item_ids``: the IDs of the matching items, as sorted strings;
    * ``contaminated``: whether there is a match and at least ``percent`` percent of the words are matched.

    Null and empty texts have no words, in both documents and items. Duplicate item IDs are listed once, and an item
    with a null ID produces matches but is not listed. Null and duplicate document IDs are passed through. Other
    columns are ignored. Empty input produces empty output, and an empty benchmark produces no matches.
    """
    results_df = _search_documents(docs.select("doc_id", "text"), benchmark, window)
    match_lengths = transform("found.matches", lambda match: match.end - match.start)
    return results_df.select(
        "doc.doc_id",
        "found.n_words",
        "found.matches",
        coalesce(array_max(match_lengths), lit(0)).alias("longest_match"),
        _count_matched_words().alias("n_hit"),
        array_sort(array_distinct(array_compact("found.item_ids"))).alias("item_ids"),
        _is_contaminated(percent).alias("contaminated"),
    )


def remove_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    percent: int = CONTAMINATION_THRESHOLD_PERCENT,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated, preserving all input columns."""
    return (
        _search_documents(docs, benchmark, window)
        .filter(~_is_contaminated(percent))
        .select("doc.*")
    )


def _count_matched_words() -> Column:
    """Count the words covered by the matches, which are sorted by start offset and may overlap."""

    def add_match(acc: Column, match: Column) -> Column:
        end = greatest(acc.end, match.end)
        return struct(
            (acc.words + end - greatest(acc.end, match.start)).alias("words"),
            end.alias("end"),
        )

    return aggregate(
        "found.matches", expr("struct(0L AS words, 0L AS end)"), add_match
    ).words


def _is_contaminated(percent: int) -> Column:
    return (size("found.matches") > 0) & (
        100 * _count_matched_words() >= percent * col("found.n_words")
    )


def _search_documents(docs: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    """Return each input row as the struct ``doc``, with its search result in the struct ``found``."""
    items = benchmark.select(
        col("item_id").cast("string"), text_or_empty().alias("text")
    ).distinct()
    total_bytes = (
        items.agg(F.sum(octet_length(concat_ws(" ", "item_id", "text")))).first()[0]
        or 1
    )
    num_passes = math.ceil(total_bytes / PASS_BYTES)
    pass_id = pmod(xxhash64("item_id", "text"), lit(num_passes))
    search_columns = (
        _build_search_column(items.filter(pass_id == i), window)
        for i in range(num_passes)
    )
    first_pass_df = docs.select(struct("*").alias("doc")).withColumn(
        "found", next(search_columns)
    )
    return reduce(_merge_search_results, search_columns, first_pass_df)


def _merge_search_results(searched: DataFrame, more: Column) -> DataFrame:
    merged = struct(
        "found.n_words",
        arrow_udf(_drop_nested_matches, _MATCHES_SCHEMA)(
            concat("found.matches", "more.matches")
        ).alias("matches"),
        concat("found.item_ids", "more.item_ids").alias("item_ids"),
    )
    return (
        materialize_as_parquet(searched)
        .withColumn("more", more)
        .select("doc", merged.alias("found"))
    )


def _drop_nested_matches(matches: pa.Array) -> pa.Array:
    """Drop matches contained in another. Documents are offset by 2^32 words, longer than any text, so none overlap."""
    doc_starts = np.arange(len(matches) + 1) << 32
    base_offsets = np.repeat(doc_starts[:-1], matches.value_lengths().to_numpy())
    starts, ends = (
        base_offsets + column.to_numpy() for column in matches.flatten().flatten()
    )
    order = np.lexsort((-ends, starts))
    return _select_maximal_matches(starts[order], ends[order], doc_starts)


def _build_search_column(items: DataFrame, window: int) -> Column:
    """Broadcast the items as word IDs, and return a column expression that searches each document for them."""
    table = items.toArrow()
    words = Words.of(table["text"].combine_chunks(), PUNCTUATION_SPLIT_TABLE)
    encoded = words.spelled().dictionary_encode()
    search_kwargs = {
        "vocabulary": encoded.dictionary,
        "patterns": np.insert(
            encoded.indices.to_numpy(), words.bounds[1:], SEPARATOR_ID
        ),
        "item_at": lengths_to_segment_ids(words.counts + 1).astype(np.int32),
        "window": window,
        "least_lengths": np.minimum(words.counts, window),
        "item_ids": table["item_id"].combine_chunks(),
    }
    broadcast_kwargs = items.sparkSession.sparkContext.broadcast(search_kwargs)
    return map_texts(
        lambda: partial(_search_shard, **broadcast_kwargs.value),
        _SEARCH_RESULT_SCHEMA,
        "doc.text",
        _SHARD_BYTES,
    )


def _search_shard(
    texts: pa.Array,
    vocabulary: pa.Array,
    patterns: np.ndarray,
    item_at: np.ndarray,
    window: int,
    least_lengths: np.ndarray,
    item_ids: pa.Array,
) -> pa.Array:
    tokens = Words.of(texts, PUNCTUATION_SPLIT_TABLE)
    word_ids = np.insert(
        pc.index_in(tokens.spelled(), vocabulary).fill_null(SEPARATOR_ID).to_numpy(),
        tokens.bounds[1:],
        SEPARATOR_ID,
    )
    doc_starts = tokens.bounds + np.arange(len(tokens.bounds))
    suffix_array = build_suffix_array(word_ids)

    match_lengths = np.zeros(len(word_ids), np.int64)
    doc_item_pairs = [np.empty((0, 2), np.int64)]
    for length, starts, lows, highs in islice(
        iter_prefix_matches(word_ids, suffix_array, patterns), window
    ):
        is_min_length = least_lengths[item_at[starts]] == length
        if not is_min_length.any():
            continue
        unique_lows, unique_indices = np.unique(lows[is_min_length], return_index=True)
        match_starts = suffix_array[
            concat_ranges(
                unique_lows, highs[is_min_length][unique_indices] - unique_lows
            )
        ]
        match_lengths[match_starts] = (
            length
            if length < window
            else _extend_matches(word_ids, match_starts, patterns, starts, window)
        )
        windows = np.column_stack([lows, highs, item_at[starts]])[is_min_length]
        doc_item_pairs.append(
            _get_doc_item_pairs(np.unique(windows, axis=0), suffix_array, doc_starts)
        )

    doc_indices, item_indices = np.unique(np.concatenate(doc_item_pairs), axis=0).T
    matched_item_ids = to_list_array(
        item_ids.take(item_indices),
        np.searchsorted(doc_indices, np.arange(len(doc_starts))),
    )
    match_starts = np.flatnonzero(match_lengths)
    columns = [
        pa.array(tokens.counts),
        _select_maximal_matches(
            match_starts, match_starts + match_lengths[match_starts], doc_starts
        ),
        matched_item_ids,
    ]
    return pa.StructArray.from_arrays(columns, ["n_words", "matches", "item_ids"])


def _extend_matches(
    words: np.ndarray,
    match_starts: np.ndarray,
    patterns: np.ndarray,
    starts: np.ndarray,
    window: int,
) -> np.ndarray:
    """Return the longest match length at each of ``match_starts``, where the pattern windows at ``starts`` occur.

    Any longer match is made up of these windows, so only the words they cover are searched again.
    """

    def extract_covered_spans(
        word_ids: np.ndarray, window_starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        start_counts, end_counts = (
            np.bincount(offsets, minlength=len(word_ids))
            for offsets in (window_starts, window_starts + window)
        )
        is_covered = np.cumsum(start_counts - end_counts) > 0
        positions = np.flatnonzero(is_covered | np.roll(is_covered, 1))
        return positions, np.where(
            is_covered[positions], word_ids[positions], SEPARATOR_ID
        )

    positions, covered_words = extract_covered_spans(words, match_starts)
    return compute_match_lengths(
        covered_words, extract_covered_spans(patterns, starts)[1]
    )[np.searchsorted(positions, match_starts)]


def _get_doc_item_pairs(
    windows: np.ndarray, suffix_array: np.ndarray, doc_starts: np.ndarray
) -> np.ndarray:
    """Return distinct (document, item) index pairs, given the suffix array range and item of each matched window.

    Identical windows share a range, which is deduplicated by document before it is joined with the items.
    """
    ranges, window_range_ids = np.unique(windows[:, :2], axis=0, return_inverse=True)
    range_sizes = ranges[:, 1] - ranges[:, 0]
    doc_indices = (
        np.searchsorted(
            doc_starts, suffix_array[concat_ranges(ranges[:, 0], range_sizes)], "right"
        )
        - 1
    )
    doc_range_ids, doc_indices = np.divmod(
        np.unique(lengths_to_segment_ids(range_sizes) * len(doc_starts) + doc_indices),
        len(doc_starts),
    )
    offsets = np.searchsorted(doc_range_ids, np.arange(len(ranges) + 1))
    doc_counts = np.diff(offsets)[window_range_ids]
    pair_keys = (
        np.repeat(windows[:, 2], doc_counts) * len(doc_starts)
        + doc_indices[concat_ranges(offsets[window_range_ids], doc_counts)]
    )
    return np.column_stack(np.divmod(np.unique(pair_keys), len(doc_starts))[::-1])


def _select_maximal_matches(
    starts: np.ndarray, ends: np.ndarray, doc_starts: np.ndarray
) -> pa.Array:
    """Return each document's matches not contained in another. Input must be sorted by start, then longest first."""
    is_maximal = np.diff(np.maximum.accumulate(ends), prepend=0) > 0
    starts = starts[is_maximal]
    ends = ends[is_maximal]
    offsets = np.searchsorted(starts, doc_starts)
    base_offsets = np.repeat(doc_starts[:-1], np.diff(offsets))
    return to_list_array(
        pa.StructArray.from_arrays(
            [starts - base_offsets, ends - base_offsets], ["start", "end"]
        ),
        offsets,
    )
