"""Test the corpus queries on the sample tables against SQL, pure Python references and held-out labels."""

import hashlib
import os
import re
import zlib
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from itertools import combinations

import duckdb
import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from tests.comparison import assert_rows_equal
from tests.llm.corpus import get_sample_dir
from tests.llm.test_near_duplicates import (
    is_similar,
    get_shingles,
    reference_connected_components,
)
from tickerframe.llm import queries, statements


def table(name, scale="sf0.01"):
    return pd.read_parquet(f"{get_sample_dir(scale)}/{name}.parquet")


def result(spark, query, scale="sf0.01"):
    return (
        query(spark, get_sample_dir(scale))
        .toPandas()
        .sort_values("doc_id", ignore_index=True)
    )


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.exact_duplicate_groups, statements.EXACT_DUPLICATE_GROUPS),
        (queries.benchmark_overlap, statements.BENCHMARK_OVERLAP),
    ],
    ids=["exact_duplicate_groups", "benchmark_overlap"],
)
def test_query_matches_reference_sql(spark, query, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.register(name, table(name))
        expected = connection.sql(statement).to_arrow_table()
    assert_rows_equal(
        query(spark, get_sample_dir()).select(*expected.column_names),
        expected,
        check_types=True,
    )


def test_near_duplicate_groups_match_exhaustive_pairwise_reference(spark):
    docs = table("documents")
    shingles_by_doc = dict(zip(docs.doc_id, map(get_shingles, docs.text), strict=True))
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingles_by_doc.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    pairs = {pair for ids in inverted_index.values() for pair in combinations(ids, 2)}
    component_ids = reference_connected_components(
        pair for pair in pairs if is_similar(*map(shingles_by_doc.get, pair), 85)
    )
    actual = result(spark, queries.near_duplicate_groups)
    assert actual.component_id.tolist() == [
        component_ids.get(doc_id, doc_id) for doc_id in sorted(shingles_by_doc)
    ]
    assert actual.n_shingles.tolist() == [
        len(shingles_by_doc[doc_id]) for doc_id in sorted(shingles_by_doc)
    ]


@pytest.mark.parametrize(
    "query, label, least",
    [
        (queries.quality_scores, "quality", 0.98),
        (queries.toxicity_scores, "toxic", 0.9),
    ],
)
def test_held_out_recall_meets_minimum_for_both_classes(spark, query, label, least):
    actual = result(spark, query, "sf0.1")
    assert actual.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in actual.doc_id
    ]
    assert (
        len(actual) == len(table("documents", "sf0.1"))
        and actual.score.between(0, 1).all()
    )
    held_out = actual[actual.held_out].merge(table("labels", "sf0.1"))
    assert (held_out.predicted == held_out[label]).groupby(
        held_out[label]
    ).mean().min() >= least


@pytest.mark.parametrize(
    "query",
    [queries.quality_scores, queries.toxicity_scores, queries.cross_entropy_scores],
)
def test_scores_ignore_held_out_labels_and_unrelated_columns(spark, tmp_path, query):
    labels = table("labels", "sf0.001")
    is_held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1
    )
    labels.loc[is_held_out, ["quality", "toxic"]] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    table("documents", "sf0.001")[::-1].assign(lang="?", source="?").to_parquet(
        tmp_path / "documents.parquet"
    )
    with ThreadPoolExecutor() as pool:
        results = pool.map(
            lambda data_dir: query(spark, data_dir).toArrow(),
            [str(tmp_path), get_sample_dir("sf0.001")],
        )
    assert_rows_equal(*results)


def test_token_file_index_covers_every_document(spark):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    docs = table("documents").sort_values("doc_id", ignore_index=True)
    ids = [
        np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4")
        for text in docs.text
    ]
    sizes = np.array(list(map(len, ids)))
    expected = docs[["doc_id"]].assign(
        start=sizes.cumsum() - sizes,
        n_tokens=sizes,
        ids_crc32=list(map(zlib.crc32, ids)),
    )
    assert_rows_equal(
        queries.token_file_index(spark, get_sample_dir()), expected, check_types=True
    )


def test_source_mixture_matches_source_weights(spark):
    by_source = result(spark, queries.source_mixture).groupby("source")
    targets = by_source.target.first()
    weights = np.resize(queries.SOURCE_WEIGHTS, len(by_source))
    np.testing.assert_allclose(
        targets, by_source["size"].sum().sum() * weights / weights.sum()
    )
    abs_errors = abs(by_source.taken.sum() - targets)
    assert (abs_errors <= by_source["size"].max() / 2).all() and (
        abs_errors / targets
    ).median() < 0.005
