import math
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    make_prose,
    with_conflicting_columns,
    words,
)
from tickerframe.llm.cross_entropy import cross_entropy_difference

TARGET_ROWS = [(i, make_prose(i)) for i in range(500, 560)] + [
    (None, None),
    (1, make_prose(1)),
    (1, make_prose(1)),
]
ROWS = [(i, make_prose(i) if i % 2 else " ".join(words(i % 6, 50))) for i in range(60)]


def reference_cross_entropy(rows, target_rows, prior=200):
    word_counts = Counter(
        word
        for _, text in target_rows
        for word in (text or "").encode().lower().split()
    )
    vocabulary = {word for word, count in word_counts.items() if count >= 2}

    def count_bigrams(text):
        tokens = [
            word if word in vocabulary else "unknown"
            for word in (text or "").encode().lower().split()
        ]
        return Counter(pairwise(["end", *tokens, "end"]))

    def compute_entropy(doc_bigrams, model):
        unigrams, num_tokens = Counter(), model.total()
        for (_, word), count in model.items():
            unigrams[word] += count
        scale = target_bigrams.total() / max(num_tokens, 1)
        bits = 0
        for (context, word), count in doc_bigrams.items():
            unigram_prob = (scale * unigrams[word] + 1) / (
                scale * num_tokens + len(vocabulary) + 2
            )
            bigram_prob = (scale * model[context, word] + prior * unigram_prob) / (
                scale * unigrams[context] + prior
            )
            bits -= count * math.log2(bigram_prob)
        return bits / doc_bigrams.total()

    target_bigrams, corpus_bigrams = (
        sum((count_bigrams(text) for _, text in dataset), Counter())
        for dataset in (target_rows, rows)
    )
    for doc_id, text in rows:
        doc_bigrams = count_bigrams(text)
        target_entropy = compute_entropy(doc_bigrams, target_bigrams)
        corpus_entropy = compute_entropy(doc_bigrams, corpus_bigrams - doc_bigrams)
        yield doc_id, doc_bigrams.total(), target_entropy, corpus_entropy, target_entropy - corpus_entropy


def collect_scores(spark, rows, target_rows, **options):
    dfs = (
        with_conflicting_columns(documents(spark, dataset))
        for dataset in (rows, target_rows)
    )
    return cross_entropy_difference(*dfs, **options).collect()


def to_sorted_matrix(rows):
    return np.array(
        sorted((-99 if row[0] is None else row[0], *row[1:]) for row in rows)
    )


@pytest.mark.parametrize(
    "broadcast_words, block_tokens", [(10**6, 10**6), (20, 10_000), (0, 10**6)]
)
def test_scores_match_reference(spark, broadcast_words, block_tokens):
    rows = ROWS + make_edge_case_rows()
    actual = collect_scores(
        spark,
        rows,
        TARGET_ROWS,
        broadcast_words=broadcast_words,
        block_tokens=block_tokens,
    )
    np.testing.assert_allclose(
        to_sorted_matrix(actual),
        to_sorted_matrix(reference_cross_entropy(rows, TARGET_ROWS)),
        atol=1e-9,
    )


def test_distinguishes_known_from_unknown_words_when_vocabulary_exceeds_broadcast_limit(
    spark,
):
    texts = [
        " ".join(f"w{i}x{position}" for position in range(1024)) for i in range(1025)
    ]
    rows = [(1, texts[7]), (2, texts[7].replace("w", "z"))]
    known, unknown = sorted(collect_scores(spark, rows, list(enumerate(texts * 2))))
    assert known.target_entropy < 7 and unknown.target_entropy > 21


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, "unheard of")], [(1, make_prose(1))]]
)
def test_handles_blocks_and_shards_without_rare_words(spark, rows):
    actual = collect_scores(spark, rows, TARGET_ROWS, broadcast_words=20)
    np.testing.assert_allclose(
        to_sorted_matrix(actual),
        to_sorted_matrix(reference_cross_entropy(rows, TARGET_ROWS)),
        atol=1e-9,
    )


def test_unseen_in_domain_texts_score_lower_than_out_of_domain_texts(spark):
    scores = collect_scores(spark, ROWS, TARGET_ROWS)
    assert max(row.score for row in scores if row.doc_id % 2) < min(
        row.score for row in scores if row.doc_id % 2 == 0
    )


def test_empty_tables(spark):
    assert collect_scores(spark, [], TARGET_ROWS) == collect_scores(spark, [], []) == []
    assert {row.score for row in collect_scores(spark, ROWS, [])} == {0}
