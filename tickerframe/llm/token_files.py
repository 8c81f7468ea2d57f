"""Storage for a tokenized corpus. Ids are ranked by frequency, so most fit in one byte, and Stream VByte encoded.

A token folder contains two Parquet tables, each of which Spark commits as a whole on any file system:

* ``ranks``: ``rank``, ``token_id`` and ``count`` for every id, by descending frequency with ties broken by id.
* ``shards``: ``doc_id``, ``start``, ``n_tokens`` and the ``control`` and ``data`` bytes of the document's ranks.
  Documents are sorted within and across files, and ``start`` is the document's global token offset.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    expr,
    floor,
    shiftrightunsigned,
    xxhash64,
)
from tokenizers import Tokenizer

from tickerframe.llm import stream_vbyte
from tickerframe.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    batch_segments,
)
from tickerframe.llm.joins import get_shuffle_partitions
from tickerframe.llm.tokenizing import tokenize_to_bytes
from tickerframe.session import new_output_path

SHARD_TOKENS = 1 << 27
_BLOCK_TOKENS = 1 << 17
_SAMPLES_PER_SHARD = 32


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int,
    shard_tokens: int = SHARD_TOKENS,
    order_by: str = "doc_id",
) -> None:
    """Tokenize every text, append ``eos_id`` and write a new token folder at ``path``.

    Texts are tokenized once. The encoded ids are shuffled once, range-partitioned on the integer column ``order_by``
    into shards of up to roughly ``shard_tokens`` tokens. No special tokens are added, and nothing is truncated.

    A null or empty text produces only ``eos_id``. Duplicate rows are kept. Ties are broken by ``doc_id`` and then by
    encoded bytes, and nulls sort first. Other columns are ignored. Empty input produces a folder with no documents.
    """
    spark = docs.sparkSession
    tokenizer = Tokenizer.from_file(tokenizer_path)
    vocab_size = max(eos_id, *tokenizer.get_vocab().values()) + 1
    id_dtype = np.min_scalar_type(vocab_size - 1)

    staging_path = new_output_path(spark, "token-ids")
    sort_keys = col(order_by).cast("long").alias("place"), col("doc_id").cast("long")
    tokenized = docs.select(
        *sort_keys, tokenize_to_bytes(spark, tokenizer, eos_id, id_dtype).alias("ids")
    )
    tokenized = tokenized.withColumn(
        "n_tokens", expr(f"length(ids) DIV {id_dtype.itemsize}")
    )
    tokenized.write.parquet(staging_path, compression="zstd")
    tokenized = spark.read.schema(tokenized.schema).parquet(staging_path)

    ranks = _compute_frequency_ranks(tokenized, vocab_size, id_dtype)
    spark.createDataFrame(ranks).coalesce(1).write.parquet(f"{path}/ranks")
    encoded = _encode_ids(
        np.argsort(ranks["token_id"].to_numpy()).astype(np.uint32), id_dtype
    )

    boundaries = _compute_shard_boundaries(tokenized, shard_tokens)
    sharded = tokenized.withColumn(
        "shard",
        _lookup_by_range(boundaries, np.arange(len(boundaries) + 1)).cast("int"),
    )
    shard_sizes = dict(sharded.groupBy("shard").sum("n_tokens").collect())
    shard_starts = lengths_to_offsets(
        np.array([shard_sizes.get(shard, 0) for shard in range(len(boundaries) + 1)])
    )
    encoded_df = sharded.withColumns(
        {"shard_start": _lookup_by_range(boundaries, shard_starts), "coded": encoded}
    )
    encoded_df = encoded_df.select(
        "shard", "shard_start", "place", "doc_id", "n_tokens", "coded.*"
    )

    shard_window = Window.partitionBy("shard").orderBy(
        "place", "doc_id", "data", "control"
    )
    running_total = F.sum("n_tokens").over(
        shard_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    start = (col("shard_start") + running_total - col("n_tokens")).alias("start")
    shards = encoded_df.repartitionById(len(boundaries) + 1, "shard").select(
        "doc_id", start, "n_tokens", "control", "data"
    )
    shards.write.parquet(f"{path}/shards", compression="zstd")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a token folder as ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (the original token ids)."""
    rank_to_id = (
        spark.read.parquet(f"{path}/ranks")
        .toArrow()
        .sort_by("rank")["token_id"]
        .to_numpy()
        .astype(np.int32)
    )

    @arrow_udf("array<int>")
    def decode(control: pa.Array, data: pa.Array, n_tokens: pa.Array) -> pa.Array:
        counts = n_tokens.to_numpy()
        offsets = lengths_to_offsets(counts)
        ids = np.empty(offsets[-1], np.int32)
        for block in batch_segments(offsets, _BLOCK_TOKENS, len(counts)):
            ranks = stream_vbyte.decode(control[block], data[block], counts[block])
            ids[offsets[block.start] : offsets[block.stop]] = rank_to_id.take(ranks)
        return to_list_array(ids, offsets)

    shards = spark.read.parquet(f"{path}/shards")
    return shards.select(
        "doc_id",
        "start",
        "n_tokens",
        decode("control", "data", "n_tokens").alias("ids"),
    )


def _iter_id_blocks(
    column: pa.Array, id_dtype: np.dtype
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the token ids and per-document token counts of a batch, in blocks of whole documents."""
    data, byte_offsets = get_bytes_and_offsets(column)
    ids = data.view(id_dtype)
    offsets = byte_offsets // id_dtype.itemsize
    counts = np.diff(offsets)
    for block in batch_segments(offsets, _BLOCK_TOKENS, len(counts)):
        yield ids[offsets[block.start] : offsets[block.stop]], counts[block]


def _compute_frequency_ranks(
    tokenized: DataFrame, vocab_size: int, id_dtype: np.dtype
) -> pa.Table:
    """Rank token ids by corpus frequency. The vocabulary size bounds both each task's output and the result."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            for ids, _ in _iter_id_blocks(batch["ids"], id_dtype):
                local_counts += np.bincount(ids, minlength=vocab_size)
        yield pa.record_batch(
            {
                "token_id": np.flatnonzero(local_counts),
                "count": local_counts[local_counts > 0],
            }
        )

    partial_counts = tokenized.select("ids").mapInArrow(
        count_tokens, "token_id long, count long"
    )
    totals = (
        partial_counts.groupBy("token_id").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["token_id"].to_numpy()] = totals["count"].to_numpy()
    ranked_ids = np.argsort(-counts, kind="stable")
    return pa.table(
        {
            "rank": np.arange(vocab_size),
            "token_id": ranked_ids,
            "count": counts[ranked_ids],
        }
    )


def _encode_ids(id_to_rank: np.ndarray, id_dtype: np.dtype) -> Column:
    @arrow_udf("control binary, data binary")
    def encode(column: pa.Array) -> pa.Array:
        blocks = (
            stream_vbyte.encode(id_to_rank.take(ids), counts)
            for ids, counts in _iter_id_blocks(column, id_dtype)
        )
        return pa.concat_arrays(
            [pa.StructArray.from_arrays(block, ["control", "data"]) for block in blocks]
        )

    return encode("ids")


def _compute_shard_boundaries(tokenized: DataFrame, shard_tokens: int) -> np.ndarray:
    """Return the inclusive upper bound on ``place`` for every shard but the last.

    Boundaries are fixed up front so that retried tasks assign the same shards. They are quantiles of a small
    hash-based sample, weighted half by tokens and half by rows so that neither long nor short documents cause skew.
    """
    num_rows, num_tokens = tokenized.agg(count("*"), F.sum("n_tokens")).first()
    if not num_rows:
        return np.empty(0, np.int64)
    num_shards = max(
        get_shuffle_partitions(tokenized.sparkSession),
        2 * math.ceil(num_tokens / shard_tokens),
    )
    expected_draws = (
        num_shards
        * _SAMPLES_PER_SHARD
        * (col("n_tokens") / num_tokens + 1 / num_rows)
        / 2
    )
    draws = floor(
        expected_draws + shiftrightunsigned(xxhash64("place", "doc_id"), 12) / 2.0**52
    ).alias("draws")
    sampled_df = tokenized.select("place", draws).filter(
        "draws > 0 AND place IS NOT NULL"
    )
    sample = (
        sampled_df.groupBy("place")
        .agg(F.sum("draws").alias("draws"))
        .toArrow()
        .sort_by("place")
    )
    shards_filled = np.cumsum(sample["draws"].to_numpy()) // _SAMPLES_PER_SHARD
    return sample["place"].to_numpy()[np.diff(shards_filled, prepend=0) > 0][
        : num_shards - 1
    ]


def _lookup_by_range(boundaries: np.ndarray, values: np.ndarray) -> Column:
    """Return the element of ``values`` for the range that contains ``place``."""

    @arrow_udf("long")
    def look_up(sort_keys: pa.Array) -> pa.Array:
        return pa.array(
            values[
                np.searchsorted(
                    boundaries, sort_keys.fill_null(np.iinfo(np.int64).min).to_numpy()
                )
            ]
        )

    return look_up("place")
