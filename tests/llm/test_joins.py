import pytest
from pyspark.sql.functions import col, when

from tests.llm.corpus import to_sorted_tuples
from tickerframe.llm import joins
from tickerframe.llm.tables import filter_by_ids
from tickerframe.operators import frames


def make_skewed_df(spark):
    key = when(col("id") % 2 == 0, -1).otherwise(col("id"))
    return spark.range(2000).select(col("id").alias("doc_id"), key.alias("key"))


def test_group_stats_cover_entire_group_for_skewed_keys(spark):
    stats_df = joins.with_group_stats(make_skewed_df(spark), ["key"], least_size=2)
    assert to_sorted_tuples(
        stats_df.groupBy("key", "group_size", "leader").count()
    ) == [(-1, 1000, 0, 1000)]


def test_salted_join_matches_unsalted_join(spark):
    skewed_df = make_skewed_df(spark)
    lookup_df = spark.range(-1, 50).select(
        col("id").alias("key"), (col("id") * 2).alias("value")
    )
    assert to_sorted_tuples(
        joins.salted_join(skewed_df, lookup_df, ["key"], "doc_id")
    ) == to_sorted_tuples(skewed_df.join(lookup_df, "key"))


def test_overloaded_bloom_filter_has_false_positives_but_no_false_negatives(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "SIEVE_ROWS", 2)
    df = make_skewed_df(spark)
    candidate_ids, rejected_ids = (
        {row.doc_id for row in split_df.collect()}
        for split_df in joins.split_by_bloom_filter(df, df.filter("doc_id < 60"))
    )
    assert candidate_ids > set(range(60)) and rejected_ids
    assert (
        candidate_ids.isdisjoint(rejected_ids)
        and len(candidate_ids | rejected_ids) == 2000
    )


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_filter_by_ids_is_exact_with_and_without_broadcast(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "SIEVE_ROWS", 1)
    monkeypatch.setattr(frames, "BROADCAST_ROWS", broadcast_rows)
    selected_df = make_skewed_df(spark).filter("doc_id < 60")
    assert to_sorted_tuples(
        filter_by_ids(make_skewed_df(spark), selected_df)
    ) == to_sorted_tuples(selected_df)
