import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tests.llm.corpus import (
    documents,
    to_sorted_tuples,
    make_edge_case_rows,
    with_conflicting_columns,
    words,
)
from tickerframe.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, mix_hash64
from tickerframe.llm.components import connected_components
from tickerframe.llm.near_duplicates import find_near_duplicates, remove_near_duplicates
from tickerframe.llm.prefix_filter import find_candidate_pairs
from tickerframe.llm.sketches import compute_similarity_sketches
from tickerframe.operators.frames import create_local_dataframe


def apply_random_edits(tokens, num_edits, seed):
    rng, edited = random.Random(seed), list(tokens)
    for pos in rng.sample(range(len(edited)), num_edits):
        edited[pos] = f"edit{seed}-{pos}"
    return edited


def make_near_duplicate_corpus():
    """Build a corpus with near-threshold copies, a transitive chain, a shared passage, short texts and edge cases."""
    texts = [apply_random_edits(words(1, 150), i % 5, i) for i in range(120)]
    texts += [words(2, 400)[6 * i : 6 * i + 100] for i in range(25)]
    texts += [words(3, 100) + words(100 + i // 2, 2 + i) for i in range(90)]
    texts += [words(4, size) for size in (24, 21, 20)] + [
        words(5, size) for size in (104, 88, 71)
    ]
    texts += [
        ["Two", "WORDS"],
        ["two\n", "words"],
        ["two"],
        ["É"],
        ["é"],
        ["again"] * 5,
        ["again"] * 50,
    ]
    random.Random(0).shuffle(texts)
    return [*enumerate(map(" ".join, texts)), *make_edge_case_rows(), (None, "two")]


def get_shingles(text):
    tokens = (text or "").encode().lower().split()
    return (
        {tuple(tokens[pos : pos + 5]) for pos in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def reference_connected_components(edges):
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def is_similar(left, right, percent):
    overlap = len(left & right)
    return overlap > 0 and 100 * overlap >= percent * (len(left) + len(right) - overlap)


def reference_near_duplicates(rows, percent):
    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    sets_with_id = [entry for entry in shingle_sets if entry[0] is not None]
    component_ids = reference_connected_components(
        (a, b)
        for (a, x), (b, y) in combinations(sets_with_id, 2)
        if is_similar(x, y, percent)
    )
    return [
        (
            doc_id,
            len(shingles),
            component_ids.get(doc_id, doc_id),
            component_ids.get(doc_id, doc_id) == doc_id,
        )
        for doc_id, shingles in shingle_sets
    ]


@pytest.mark.parametrize("percent", [80, 85])
def test_clusters_match_all_pairs_comparison(spark, percent):
    rows = make_near_duplicate_corpus()
    actual_df = find_near_duplicates(
        with_conflicting_columns(documents(spark, rows)), percent
    )
    assert to_sorted_tuples(actual_df) == to_sorted_tuples(
        reference_near_duplicates(rows, percent)
    )


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [
        (3, "same text"),
        (2, "Same  text"),
        (4, "other"),
        (4, "other"),
        (5, None),
        (6, None),
        (None, "other"),
    ]
    docs = with_conflicting_columns(documents(spark, rows)).select(
        "text", expr("* EXCEPT (text)")
    )
    assert to_sorted_tuples(remove_near_duplicates(docs)) == to_sorted_tuples(
        docs.filter("NOT doc_id <=> 3").distinct()
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_sketches_match_reference():
    hash_sets = [
        mix_hash64(np.arange(size, dtype=np.uint64) + np.uint64(1000 * size))
        for size in (1, 2, 0, 9, 300)
    ]
    size = 16
    expected = np.full((5, 16), 2**64 - 1, np.uint64)
    for sketch, hashes in zip(expected, hash_sets, strict=True):
        for round_index in range(2 * size):
            for value in mix_hash64(
                hashes + np.array([round_index + 1], np.uint64) * GOLDEN_GAMMA
            ).tolist():
                bucket = value % size if round_index < size else round_index - size
                sketch[bucket] = min(
                    int(sketch[bucket]), round_index << 48 | value >> 16
                )
    assert np.array_equal(
        compute_similarity_sketches(
            np.concatenate(hash_sets),
            lengths_to_offsets(list(map(len, hash_sets))),
            size,
        ),
        expected,
    )


@pytest.mark.parametrize("size", [9, 900])
def test_sketch_agreement_estimates_jaccard_similarity(size):
    hashes = (
        np.random.default_rng(1)
        .integers(0, 2**63, (200, size * 10 // 9))
        .astype(np.uint64)
    )
    offsets = np.arange(201) * size
    left, right = (
        compute_similarity_sketches(subset.ravel(), offsets, 125)
        for subset in (hashes[:, :size], hashes[:, -size:])
    )
    agreement = (left == right).mean(axis=1)
    assert abs(agreement.mean() - 0.8) < 0.01 and agreement.std() < 1.1 * np.sqrt(
        0.8 * 0.2 / 125
    )


def test_connected_components_of_long_chain_and_star_graphs(spark):
    edges = (
        [(i, i + 1) for i in range(200)]
        + [(1000, i) for i in range(500, 700)]
        + [(7, 7), (2000, 2000)]
    )
    components_df = connected_components(
        create_local_dataframe(spark, edges, "a long, b long")
    )
    stats_df = (
        components_df.groupBy("component")
        .agg(F.min("node"), F.max("node"), count("*"))
        .drop("component")
    )
    assert to_sorted_tuples(stats_df) == [(0, 200, 201), (500, 1000, 201)]


def test_prefix_filter_finds_all_similar_pairs_and_skips_shared_passages_and_same_component(
    spark,
):
    rng = random.Random(5)
    overlapping_sets = [
        set(rng.sample(range(30), rng.randint(22, 30))) for _ in range(40)
    ]
    shared_passage_sets = [
        {*range(100, 160), *range(1000 * i, 1000 * i + 8)} for i in range(1, 200)
    ]
    shingle_sets = overlapping_sets + shared_passage_sets
    rows = [
        (doc_id, 0, doc_id, sorted(shingles))
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    rows += [
        (doc_id, 0, 500, [*range(200, 260), -doc_id]) for doc_id in range(500, 700)
    ]
    schema = "doc_id long, fingerprint int, component long, shingles array<long>"
    pairs = {
        tuple(sorted(row))
        for row in find_candidate_pairs(
            create_local_dataframe(spark, rows, schema), 85
        ).collect()
    }
    assert (
        pairs
        >= {
            (a, b)
            for a, b in combinations(range(len(shingle_sets)), 2)
            if is_similar(shingle_sets[a], shingle_sets[b], 85)
        }
        != set()
    )
    assert max(map(max, pairs)) < len(overlapping_sets)
