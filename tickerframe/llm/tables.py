"""Readers for the corpus tables, and sampling of labelled training data for classifiers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit, xxhash64

from tickerframe.llm.joins import split_by_bloom_filter
from tickerframe.llm.texts import text_or_empty
from tickerframe.operators import frames
from tickerframe.operators.frames import broadcast_if_small, union_by_name


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``benchmark`` or ``pages``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a row is in the holdout set, the third of all ids reserved for measuring accuracy."""
    return coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))


def read_training_labels(spark: SparkSession, folder: str, label_col: str) -> DataFrame:
    """Read ``doc_id`` and ``label_col`` (aliased to ``label``) from the label table, excluding held-out rows."""
    return (
        read_table(spark, folder, "labels")
        .filter(~is_held_out())
        .select("doc_id", col(label_col).alias("label"))
    )


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Semi-join on ``doc_id``. Small id sets are broadcast; large ones use a Bloom filter to reduce the shuffle."""
    doc_ids = ids.select("doc_id")
    if doc_ids.count() <= frames.BROADCAST_ROWS:
        return docs.join(broadcast(doc_ids), "doc_id", "left_semi")
    return split_by_bloom_filter(docs, doc_ids)[0].join(doc_ids, "doc_id", "left_semi")


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_per_class: int
) -> DataFrame:
    """Return ``text`` and ``label`` for up to ``max_per_class`` documents per label, sampled by id hash.

    Labels other than 0 and 1, labels with no matching document and empty texts are dropped. Texts are deduplicated
    within each label. If several texts share an id, the first in sort order is used.
    """
    matched = (
        labels.select("doc_id", col("label").cast("int"))
        .distinct()
        .join(docs, "doc_id", "left_semi")
    )
    sort_keys = xxhash64("doc_id"), "doc_id"
    sampled = union_by_name(
        matched.filter(col("label") == label).orderBy(*sort_keys).limit(max_per_class)
        for label in (0, 1)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).filter(
        col("text") != ""
    )
    examples = texts.join(broadcast_if_small(sampled, 2 * max_per_class), "doc_id")
    return (
        examples.groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .select("text", "label")
        .distinct()
    )
