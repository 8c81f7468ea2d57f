"""Turn raw documents into token files: filter by quality, deduplicate, decontaminate, mix and tokenize.

Every stage takes the session, the previous stage's output, and the corpus directory. Each result is materialized
as Parquet in the shared directory, so losing an executor requires recomputing at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession

from tickerframe.llm.decontamination import remove_contaminated
from tickerframe.llm.mixing import mix_sources, apply_mixture
from tickerframe.llm.near_duplicates import remove_near_duplicates
from tickerframe.llm.quality import fit_quality_model, remove_low_quality
from tickerframe.llm.queries import SOURCE_WEIGHTS, write_and_index_token_files
from tickerframe.llm.tables import read_table, read_training_labels
from tickerframe.session import materialize_as_parquet


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on the labelled corpus, then drop documents that it rejects or that have no words."""
    model = fit_quality_model(
        read_table(spark, sf_dir, "documents"),
        read_training_labels(spark, sf_dir, "quality"),
    )
    return remove_low_quality(docs, model)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest ID, per near-duplicate cluster (80% Jaccard similarity on five-word shingles)."""
    return remove_near_duplicates(docs, percent=80, width=5)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are at least 5% benchmark text. Null and empty texts are kept."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times to match the source weights. Copies keep the original ID."""
    return apply_mixture(docs, mix_sources(docs, SOURCE_WEIGHTS))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows, including duplicates, to token files in the shared directory and return their index."""
    return write_and_index_token_files(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("token_ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs
