"""Exact deduplication by progressive refinement, using only built-in DataFrame functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    substring,
    xxhash64,
)

from tickerframe.llm.joins import split_by_bloom_filter, with_group_stats
from tickerframe.llm.texts import WHITESPACE_CHARS, text_or_empty
from tickerframe.session import materialize_as_parquet


def normalise_whitespace() -> Column:
    """Return the ``text`` column with each run of whitespace collapsed to a single space."""
    # The lookbehind skips single spaces, which make up nearly all runs and need no replacement.
    pattern = f"[{WHITESPACE_CHARS}](?:[{WHITESPACE_CHARS}]+|(?<! ))"
    return regexp_replace(text_or_empty(), pattern, " ")


def find_exact_duplicates(docs: DataFrame, prefix_length: int = 256) -> DataFrame:
    """Group documents whose texts are identical after whitespace normalisation.

    Documents are grouped by length, then by a hash of their first ``prefix_length`` characters. Only the
    remaining duplicate candidates are re-read and grouped by SHA-256. The prefix length affects performance
    but never the result. No text is shuffled.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the group's smallest id), ``group_size``, ``kept``
    and ``text_sha256``. For documents ruled out early, SHA-256 is computed only if that last column is selected.

    Null and empty texts are equal, and differ from whitespace-only text. Duplicate rows count towards
    ``group_size`` and get the same result. Any non-null id is preferred over a null id. Other columns are
    ignored, and empty input gives empty output.
    """
    texts = docs.select("doc_id", "text")
    fingerprints = materialize_as_parquet(
        texts.withColumn("text", normalise_whitespace()).select(
            "doc_id",
            octet_length("text").alias("length"),
            xxhash64(substring("text", 1, prefix_length)).alias("prefix_hash"),
        )
    )
    same_length = materialize_as_parquet(
        with_group_stats(fingerprints, ["length"], least_size=2).select(
            fingerprints.columns
        )
    )
    same_prefix = with_group_stats(same_length, ["length", "prefix_hash"], least_size=2)
    candidates, unique_docs = split_by_bloom_filter(texts, same_prefix)

    digest = sha2(normalise_whitespace(), 256).alias("text_sha256")
    same_text = with_group_stats(
        materialize_as_parquet(candidates.select("doc_id", digest)), ["text_sha256"]
    )
    singletons = unique_docs.select(
        "doc_id", digest, col("doc_id").alias("leader"), lit(1).alias("group_size")
    )
    return same_text.unionByName(singletons).select(
        "doc_id",
        col("leader").alias("keep_id"),
        "group_size",
        col("doc_id").eqNullSafe(col("leader")).alias("kept"),
        "text_sha256",
    )
