import hashlib
import re
from collections import defaultdict

import pytest

from tests.llm.corpus import (
    documents,
    to_sorted_tuples,
    make_edge_case_rows,
    uses_python_workers,
    with_conflicting_columns,
)
from tickerframe.llm import joins
from tickerframe.llm.exact_duplicates import find_exact_duplicates

SHARED_PREFIX = "the same beginning " * 30
ROWS = [
    *enumerate(
        [
            "a b",
            "a  b",
            "a\t\r\n\x0b\x0cb",
            "a\nb",
            "a \nb",
            " a b",
            "a b ",
            "A b",
            "a\u00a0b",
            "b a",
            " ",
        ]
    ),
    (20, SHARED_PREFIX + "one"),
    (21, SHARED_PREFIX + "two"),
    (19, SHARED_PREFIX + " two"),
    *((doc_id, "a very common text") for doc_id in range(100, 400)),
    *make_edge_case_rows(),
    (None, "a b"),
]


def reference_exact_duplicates(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    for text, ids in groups.items():
        keep_id = min((doc_id for doc_id in ids if doc_id is not None), default=None)
        for doc_id in ids:
            yield doc_id, keep_id, len(ids), doc_id == keep_id, hashlib.sha256(
                text.encode()
            ).hexdigest()


@pytest.mark.parametrize("prefix_length, sieve_rows", [(256, joins.SIEVE_ROWS), (1, 1)])
def test_duplicate_groups_match_reference(
    spark, monkeypatch, prefix_length, sieve_rows
):
    monkeypatch.setattr(joins, "SIEVE_ROWS", sieve_rows)
    actual_df = find_exact_duplicates(
        with_conflicting_columns(documents(spark, ROWS)), prefix_length
    )
    assert to_sorted_tuples(actual_df) == to_sorted_tuples(
        reference_exact_duplicates(ROWS)
    )
    assert not uses_python_workers(actual_df)


def test_sha256_is_pruned_from_plan_when_hash_column_is_dropped(spark):
    result_df = find_exact_duplicates(documents(spark, ROWS[:5])).drop("text_sha256")
    assert "sha2(" not in result_df._jdf.queryExecution().optimizedPlan().toString()


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
