import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    documents,
    to_sorted_tuples,
    make_edge_case_rows,
    make_prose,
    with_conflicting_columns,
    words,
)
from tickerframe.llm import decontamination
from tickerframe.llm.decontamination import find_contamination, remove_contaminated
from tickerframe.llm.suffix_arrays import (
    SEPARATOR_ID,
    compute_match_lengths,
    build_suffix_array,
)
from tickerframe.operators.frames import create_local_dataframe

BENCHMARK_WORDS = words(1, 40)
BENCHMARK_ITEMS = [
    (10, " ".join(BENCHMARK_WORDS)),
    (9, " ".join(BENCHMARK_WORDS[:15])),
    (9, " ".join(BENCHMARK_WORDS[:15])),
    (2, "Short item, whole."),
    (None, "an item without id"),
    (3, None),
    (4, "?!"),
]
ROWS = [
    (1, " ".join(words(2, 5) + BENCHMARK_WORDS + words(3, 5))),
    (2, ",\n".join(BENCHMARK_WORDS[20:33]).replace("a", "A")),
    (3, " ".join(BENCHMARK_WORDS[20:32])),
    (4, " ".join(BENCHMARK_WORDS[32:])),
    (5, " ".join(BENCHMARK_WORDS[20:33] + words(4, 247))),
    (6, " ".join(BENCHMARK_WORDS[20:33] + words(4, 248))),
    (7, "short_item whole; short item; an item without id"),
    (8, " ".join(words(5, 100_000) + BENCHMARK_WORDS[:14])),
    *make_edge_case_rows(),
]


def make_benchmark_df(spark, items):
    return with_conflicting_columns(
        create_local_dataframe(spark, items, "item_id long, text string")
    )


def split(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def reference_contamination(rows, items, window):
    ngram_index = {}
    for item_id, text in items:
        item_tokens = split(text)
        for size in range(min(window, len(item_tokens)) or 1, len(item_tokens) + 1):
            for pos in range(len(item_tokens) - size + 1):
                ngram_index.setdefault(item_tokens[pos : pos + size], set()).add(
                    item_id
                )
    sizes = set(map(len, ngram_index))
    first_words = {ngram[0] for ngram in ngram_index}
    for doc_id, text in rows:
        tokens = split(text)
        starts = [pos for pos, word in enumerate(tokens) if word in first_words]
        spans = {
            (pos, pos + n)
            for pos in starts
            for n in sizes
            if pos + n <= len(tokens) and tokens[pos : pos + n] in ngram_index
        }
        maximal_spans = sorted(
            s
            for s in spans
            if not any(o != s and o[0] <= s[0] and s[1] <= o[1] for o in spans)
        )
        num_matched = len({pos for span in spans for pos in range(*span)})
        item_ids = sorted(
            {
                str(item)
                for start, end in spans
                for item in ngram_index[tokens[start:end]]
                if item is not None
            }
        )
        longest_match = max((end - start for start, end in spans), default=0)
        yield doc_id, len(
            tokens
        ), maximal_spans, longest_match, num_matched, item_ids, num_matched > 0 and 20 * num_matched >= len(
            tokens
        )


def collect_contamination(spark, rows, items, window=13):
    result_df = find_contamination(
        with_conflicting_columns(documents(spark, rows)),
        make_benchmark_df(spark, items),
        window,
    )
    return to_sorted_tuples(
        (*row[:2], list(map(tuple, row.matches)), *row[3:])
        for row in result_df.collect()
    )


@pytest.mark.parametrize("pass_bytes", [decontamination.PASS_BYTES, 150])
def test_contamination_matches_reference_for_any_number_of_passes(
    spark, monkeypatch, pass_bytes
):
    monkeypatch.setattr(decontamination, "PASS_BYTES", pass_bytes)
    assert collect_contamination(spark, ROWS, BENCHMARK_ITEMS) == to_sorted_tuples(
        reference_contamination(ROWS, BENCHMARK_ITEMS, 13)
    )


def test_repetitive_texts_match_reference(spark):
    rng = random.Random(7)
    rows = [
        (i, " ".join(rng.choices("aabc", k=rng.randrange(60)))) for i in range(80)
    ] + [(99, "a " * 90)]
    items = [
        (i, " ".join(rng.choices("ab", k=rng.randrange(4, 20)))) for i in range(12)
    ] + [(12, "a " * 30)]
    assert collect_contamination(spark, rows, items, 6) == to_sorted_tuples(
        reference_contamination(rows, items, 6)
    )


def test_removes_only_contaminated_rows_and_preserves_columns(spark):
    docs = with_conflicting_columns(documents(spark, ROWS))
    clean_df = remove_contaminated(docs, make_benchmark_df(spark, BENCHMARK_ITEMS))
    assert clean_df.columns == docs.columns
    assert to_sorted_tuples(clean_df) == to_sorted_tuples(
        docs.filter("doc_id IS NULL OR doc_id NOT IN (1, 2, 5, 7)")
    )


def test_empty_tables(spark):
    assert collect_contamination(spark, [], BENCHMARK_ITEMS) == []
    assert collect_contamination(spark, ROWS[:2], []) == to_sorted_tuples(
        reference_contamination(ROWS[:2], [], 13)
    )


def test_suffix_array_is_sorted():
    text = np.append(
        np.random.default_rng(0).choice([SEPARATOR_ID, 0, 1], 500, p=[0.02, 0.8, 0.18]),
        SEPARATOR_ID,
    )
    suffix_array = build_suffix_array(text)
    truncated_suffixes = [
        text[pos:].tolist()[: text[pos:].tolist().index(SEPARATOR_ID)]
        for pos in suffix_array
    ]
    assert sorted(suffix_array) == np.flatnonzero(text != SEPARATOR_ID).tolist()
    assert truncated_suffixes == sorted(truncated_suffixes)


@given(*[st.lists(st.sampled_from([0, 0, 0, 1, 1, SEPARATOR_ID]), max_size=30)] * 2)
@settings(database=None, deadline=None, max_examples=300)
def test_match_lengths_equal_brute_force(text, patterns):
    def common_prefix_length(left, right):
        return next(
            i
            for i, (a, b) in enumerate(zip(left, right))
            if a != b or a == SEPARATOR_ID
        )

    text, patterns = [*text, SEPARATOR_ID], [*patterns, SEPARATOR_ID]
    expected = [
        max(
            common_prefix_length(text[pos:], patterns[start:])
            for start in range(len(patterns))
        )
        for pos in range(len(text))
    ]
    assert (
        compute_match_lengths(np.array(text), np.array(patterns)).tolist() == expected
    )


@pytest.mark.parametrize("pass_bytes", [decontamination.PASS_BYTES, 400_000])
def test_very_long_and_repetitive_items_are_fully_matched(
    spark, monkeypatch, pass_bytes
):
    monkeypatch.setattr(decontamination, "PASS_BYTES", pass_bytes)
    items = [("book", make_prose(1, 100_000)), ("laughter", "ha " * 50_000)]
    docs = documents(spark, [(1, f"Chapter one. {items[0][1]}"), (2, "ha " * 100_000)])
    benchmark_df = create_local_dataframe(spark, items, "item_id string, text string")
    long_doc, repetitive_doc = sorted(find_contamination(docs, benchmark_df).collect())
    assert (long_doc.matches, long_doc.item_ids) == ([(2, 100_002)], ["book"])
    assert (
        repetitive_doc.longest_match,
        repetitive_doc.n_hit,
        len(repetitive_doc.matches),
    ) == (50_000, 100_000, 50_001)
