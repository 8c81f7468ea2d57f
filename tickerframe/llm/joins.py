"""Join helpers that handle key skew and avoid shuffling document text."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tickerframe.session import materialize_as_parquet

# Maximum number of 64-bit words (one per row) in the Bloom filter, regardless of the number of ids.
SIEVE_ROWS = 1 << 22


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _add_salt(df: DataFrame, spread_by: str) -> DataFrame:
    return df.withColumn(
        "salt", pmod(xxhash64(spread_by), lit(get_shuffle_partitions(df.sparkSession)))
    )


def salted_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Inner join ``df`` with ``table``, salting by the ``spread_by`` column to distribute hot keys across tasks.

    Each row of ``table`` is replicated only for the salts that occur with its key, so rare keys add little overhead.
    """
    salted = _add_salt(df, spread_by)
    return salted.join(
        salted.select(*keys, "salt").distinct().join(table, [*keys]), [*keys, "salt"]
    ).drop("salt")


def with_group_stats(
    df: DataFrame, keys: Sequence[str], least_size: int = 1, order: Column | None = None
) -> DataFrame:
    """Add ``group_size`` and ``leader`` columns, keeping only groups with at least ``least_size`` rows.

    ``leader`` is the group's minimum of ``order``, which defaults to ``doc_id``. Groups are aggregated per salt,
    then per key, and joined back on key and salt, so no single task has to process a whole group.
    """
    salted = _add_salt(df, "doc_id")
    leader = F.min("doc_id" if order is None else order)
    partial_stats = salted.groupBy(*keys, "salt").agg(
        count("*").alias("group_size"), leader.alias("leader")
    )
    group_stats = partial_stats.groupBy(*keys).agg(
        F.sum("group_size").alias("group_size"),
        F.min("leader").alias("leader"),
        collect_list("salt").alias("salt"),
    )
    group_stats = group_stats.filter(col("group_size") >= least_size).withColumn(
        "salt", explode("salt")
    )
    return salted.join(group_stats, [*keys, "salt"]).drop("salt")


def filter_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key occurs more than once, with its ``count``. Intended for mostly unique keys.

    Salting would double the work for the unique keys. The counts are materialised instead, so the join has two plain
    shuffles and adaptive query execution (AQE) can split skewed partitions.
    """
    return df.join(
        materialize_as_parquet(df.groupBy(key).count().filter(col("count") > 1)), key
    )


def split_by_bloom_filter(
    docs: DataFrame, ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs``, without shuffling them, into rows whose ``doc_id`` may be in ``ids`` and definite non-matches.

    The ids are hashed into a bounded-size bitmap, which is broadcast. The first DataFrame contains every match plus
    false positives, whose rate grows as the bitmap fills, so the caller must follow up with an exact check.
    """

    def locate_bit(doc_id: Column) -> tuple[Column, Column]:
        bit_index = pmod(xxhash64(doc_id.cast("long")), lit(64 * SIEVE_ROWS))
        return shiftright(bit_index, 6), call_function(
            "shiftleft", lit(1).cast("long"), (bit_index % 64).cast("int")
        )

    word_index, bit_mask = locate_bit(col("doc_id"))
    bitmap = broadcast(
        materialize_as_parquet(
            ids.groupBy(word_index.alias("row_no")).agg(bit_or(bit_mask).alias("bits"))
        )
    )
    word_index, bit_mask = locate_bit(docs["doc_id"])
    is_set = (bitmap["row_no"] == word_index) & (
        bitmap["bits"].bitwiseAND(bit_mask) != 0
    )
    return docs.join(bitmap, is_set, "left_semi"), docs.join(
        bitmap, is_set, "left_anti"
    )
