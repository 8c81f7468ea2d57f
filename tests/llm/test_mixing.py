import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    to_sorted_tuples,
    make_edge_case_rows,
    uses_python_workers,
    with_conflicting_columns,
)
from tickerframe.llm import mixing
from tickerframe.llm.mixing import mix_sources, apply_mixture, compute_source_targets
from tickerframe.llm.splitting_tree import (
    assign_blocks_to_shards,
    sample_hypergeometric,
)
from tickerframe.operators.frames import create_local_dataframe

SOURCES = ["web"] * 10 + ["Books"] + ["code"] * 4 + ["édu"] * 3 + [None] * 2
ROWS = [(i, "word\t" * (1 + i % 23), SOURCES[i % 20]) for i in range(1500)]


def make_corpus_df(spark, rows, num_partitions=3):
    df = create_local_dataframe(spark, rows, "doc_id long, text string, source string")
    return with_conflicting_columns(df).repartition(num_partitions)


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap():
    assert compute_source_targets([(10, 5), (100, 2), (890, 1)], 1.0, 3) == [
        30,
        300,
        670,
    ]
    assert compute_source_targets(
        [(10, 5), (500, 2), (420, 1), (0, 4), (0, 0)], 1.0, 3
    ) == [30, 600, 300, 0, 0]
    assert compute_source_targets([(10, 1), (990, 0)], 0.5, 3) == [30, 0]


def test_mixture_meets_targets_regardless_of_partitioning(spark):
    mixture = mix_sources(make_corpus_df(spark, ROWS), (5, 2, 1), shards=6)
    rows = mixture.documents.collect()
    placements = mixture.placements.collect()
    assert not uses_python_workers(mixture.documents)
    assert sorted((row.doc_id, row.size) for row in rows) == [
        (i, 1 + i % 23) for i in range(1500)
    ]

    sorted_sources = ["Books", "code", "web", "édu", None]
    sizes = [
        sum(row.size for row in rows if row.source == source)
        for source in sorted_sources
    ]
    targets = compute_source_targets(
        list(zip(sizes, (5, 2, 1, 5, 2), strict=True)), 1.0, 3
    )
    for source, size, target in zip(sorted_sources, sizes, targets, strict=True):
        source_rows = [row for row in rows if row.source == source]
        assert {(row.source_size, row.target) for row in source_rows} == {
            (size, float(target))
        }
        assert abs(sum(row.taken for row in source_rows) - target) <= 23 / 2
        assert {row.taken / row.size for row in source_rows} == {
            math.floor(target / size),
            math.ceil(target / size),
        }

    assert Counter(placement.doc_id for placement in placements) == {
        r.doc_id: r.taken // r.size for r in rows if r.taken
    }
    by_shard = defaultdict(list)
    for placement in placements:
        by_shard[placement.shard].append(placement)
    assert sorted(by_shard) == list(range(6))
    for shard_placements in by_shard.values():
        assert sorted(placement.position for placement in shard_placements) == list(
            range(len(shard_placements))
        )
        assert (
            abs(
                sum(placement.size for placement in shard_placements) / sum(sizes)
                - 1 / 6
            )
            < 0.02
        )
        assert {placement.source for placement in shard_placements} == set(
            sorted_sources
        )

    repartitioned_mixture = mix_sources(
        make_corpus_df(spark, ROWS[::-1], 7), (5, 2, 1), shards=6
    )
    assert to_sorted_tuples(repartitioned_mixture.placements) == to_sorted_tuples(
        placements
    )


def test_mixes_edge_case_rows_and_preserves_columns(spark):
    rows = [(doc_id, text, "odd") for doc_id, text in make_edge_case_rows()] + [
        (1, "", "blank"),
        (2, "left out", "unnamed"),
    ]
    docs = make_corpus_df(spark, rows)
    mixture = mix_sources(
        docs, {"odd": 1, "blank": 1}, budget_share=5, most_epochs=2, shards=2
    )
    sizes = [
        (doc_id, len((text or "").encode().split()), source)
        for doc_id, text, source in rows
    ]
    expected = [
        (doc_id, size, 2 * size * (source == "odd")) for doc_id, size, source in sizes
    ]
    assert to_sorted_tuples(
        mixture.documents.select("doc_id", "size", "taken")
    ) == to_sorted_tuples(expected)
    non_blank_df = docs.filter(
        "source = 'odd' AND (doc_id IS NULL OR doc_id NOT IN (9001, 9002, 9003))"
    )
    assert to_sorted_tuples(apply_mixture(docs, mixture)) == to_sorted_tuples(
        non_blank_df.union(non_blank_df)
    )


def test_empty_input_returns_empty_mixture(spark):
    mixture = mix_sources(make_corpus_df(spark, []), (1,), shards=2)
    assert mixture.documents.collect() == mixture.placements.collect() == []


def test_rejects_too_many_sources(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MOST_SOURCES", 4)
    with pytest.raises(ValueError, match="at most 4 sources"):
        mix_sources(make_corpus_df(spark, ROWS), (1,))


def test_assigns_each_block_once_to_equal_sized_shards_with_expected_variance(spark):
    quotas = [(0, 9000), (1, 0), (2, 2999), (3, 1)]
    assignments = assign_blocks_to_shards(
        create_local_dataframe(spark, quotas, "source_no int, blocks long"), 300, seed=4
    ).collect()
    assert sorted(row[1:] for row in assignments) == [
        (source_no, block)
        for source_no, num_blocks in quotas
        for block in range(num_blocks)
    ]
    assert Counter(row.shard for row in assignments) == dict.fromkeys(range(300), 40)
    first_source_counts = np.bincount(
        [row.shard for row in assignments if row.source_no == 0]
    )
    assert first_source_counts.var() == pytest.approx(40 * 0.75 * 0.25, rel=0.25)


@pytest.mark.parametrize(
    "total, marked, drawn", [(20, 7, 12), (1000, 900, 500), (5, 5, 2), (5, 3, 0)]
)
def test_samples_follow_hypergeometric_distribution(spark, total, marked, drawn):
    sample_col = sample_hypergeometric(
        *(lit(value).cast("long") for value in (total, marked, drawn)), col("id")
    )
    observed_counts = dict(
        spark.range(10_000).groupBy(sample_col.alias("draw")).count().collect()
    )
    for count in range(drawn + 1):
        expected_prob = (
            math.comb(marked, count)
            * math.comb(total - marked, drawn - count)
            / math.comb(total, drawn)
        )
        assert observed_counts.get(count, 0) / 10_000 == pytest.approx(
            expected_prob, abs=0.015
        )
