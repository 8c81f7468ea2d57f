"""Predefined corpus queries. Each takes a Spark session and a corpus directory and processes the full table."""

import os
import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    concat_ws,
    sha2,
    size,
    transform,
)

from tickerframe.llm.cross_entropy import cross_entropy_difference
from tickerframe.llm.decontamination import find_contamination
from tickerframe.llm.exact_duplicates import find_exact_duplicates
from tickerframe.llm.lexicon_learning import fit_lexicon
from tickerframe.llm.mixing import mix_sources
from tickerframe.llm.near_duplicates import find_near_duplicates
from tickerframe.llm.quality import fit_quality_model, score_quality
from tickerframe.llm.tables import (
    is_held_out,
    read_table,
    read_training_labels,
    filter_by_ids,
)
from tickerframe.llm.token_files import read_token_files, write_token_files
from tickerframe.llm.toxicity import score_toxicity
from tickerframe.session import new_output_path

# Tokenizer file name within TOKENIZER_DIR, and the token id that marks the end of a document.
TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2

# Mixing weights, assigned to sources in name order and cycled as needed.
SOURCE_WEIGHTS = (5, 2, 1)


def exact_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the one kept among its exact duplicates, comparing whitespace-normalised text."""
    return find_exact_duplicates(read_table(spark, sf_dir, "documents"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a kNN classifier trained without the held-out labels."""
    docs = read_table(spark, sf_dir, "documents")
    model = fit_quality_model(docs, read_training_labels(spark, sf_dir, "quality"))
    return score_quality(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster at 85% Jaccard similarity over five-word shingles."""
    return find_near_duplicates(read_table(spark, sf_dir, "documents"), percent=85)


def cross_entropy_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document by cross-entropy difference between the high-quality training documents and the corpus.

    Held-out labels are not used.
    """
    docs = read_table(spark, sf_dir, "documents")
    positive_labels = read_training_labels(spark, sf_dir, "quality").filter("label = 1")
    return cross_entropy_difference(docs, filter_by_ids(docs, positive_labels))


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to token files and return a per-document index of their contents."""
    return write_and_index_token_files(read_table(spark, sf_dir, "documents"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon trained without the held-out labels."""
    docs = read_table(spark, sf_dir, "documents")
    lexicon = fit_lexicon(docs, read_training_labels(spark, sf_dir, "toxic"))
    return score_toxicity(docs, lexicon).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words sampled per document for a corpus-sized mixture, capped at three epochs per source."""
    mixture = mix_sources(read_table(spark, sf_dir, "documents"), SOURCE_WEIGHTS)
    return mixture.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how much of each document overlaps the benchmark, and which items it matches."""
    contamination = find_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )


def write_and_index_token_files(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files to the shared directory and read back each document's offset, token count and checksum."""
    spark = docs.sparkSession
    path = new_output_path(spark, "tokens")
    write_token_files(
        docs,
        path,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
        EOS_TOKEN_ID,
    )
    checksum = arrow_udf(_compute_checksums, "long")("ids").alias("ids_crc32")
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", checksum)


def _filter_secrets_by_kind(*kinds: str) -> Column:
    return F.filter("secrets", lambda span: span.kind.isin(*kinds))


def _listed(spans: Column) -> Column:
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def _compute_checksums(ids: pa.Array) -> pa.Array:
    """Return the CRC-32 of each list of token ids, encoded as little-endian 32-bit integers."""
    values = ids.values.to_numpy().astype("<i4", copy=False)
    return pa.array(
        [
            zlib.crc32(values[start:end])
            for start, end in pairwise(ids.offsets.to_pylist())
        ],
        pa.int64(),
    )
