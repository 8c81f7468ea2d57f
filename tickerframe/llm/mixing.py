"""Mix sources by target weight and distribute the result to shuffled shards, using only built-in DataFrame functions."""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import cycle
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    isnull,
    lit,
    regexp_count,
    row_number,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tickerframe.llm.joins import get_shuffle_partitions
from tickerframe.llm.splitting_tree import assign_blocks_to_shards
from tickerframe.llm.texts import WHITESPACE_CHARS, text_or_empty
from tickerframe.operators.frames import create_local_dataframe, union_by_name
from tickerframe.session import materialize_as_parquet

# Maximum number of sources, since each one needs a weight and an entry in every node of the splitting tree.
MOST_SOURCES = 10_000

SHARD_WORDS = 1 << 26
_MIN_SHARDS = 64
_BLOCKS_PER_SHARD = 256

# Each source is sorted in hash ranges of at most roughly this many documents, each within a single task.
_DOCS_PER_HASH_RANGE = 1 << 18

# Number of subsequent documents considered when filling the remaining gap to a source's target.
_MAX_FILLER_DOCS = 64

Weights = Mapping[str | None, float] | Sequence[float]


class Mixture(NamedTuple):
    """A data mixture plan, which references documents but contains no text.

    Attributes:
        documents: One row per input row: ``doc_id``, ``source``, ``size`` in words, the source's ``source_size`` and
            ``target``, and ``taken``, the document's total word count across all its placements.
        placements: One row per document copy in the mixture: ``shard``, ``position`` within the shard, ``doc_id``,
            ``content`` (a hash of source and text), ``source``, ``size`` and ``epoch``, the index of the copy.
    """

    documents: DataFrame
    placements: DataFrame


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    most_epochs: int = 3,
    shards: int | None = None,
    seed: int = 0,
) -> Mixture:
    """Plan a mixture of ``budget_share`` times the corpus word count, allocated across ``source`` values by weight.

    ``weights`` is either a mapping by source (missing sources get 0) or a sequence cycled over the sources in code
    point order, nulls last. Each source is capped at ``most_epochs`` times its word count; see
    ``compute_source_targets``.

    Each source forms a stream of whole documents in random order, repeated as needed, that ends within half a
    document of its target. The stream is split into blocks of equal word count, which ``assign_blocks_to_shards``
    distributes; a document belongs to the block in which it starts. Each shard is then shuffled independently.
    All randomness comes from hashing ``seed`` and the rows, so results are deterministic regardless of partitioning.

    A null source is treated as a regular source. Null, empty and whitespace-only texts have size 0 and are never
    selected. Rows with null or duplicate ids are treated as regular documents. Other columns are ignored, and empty
    input gives an empty mixture.
    """
    spark = docs.sparkSession
    word_count = regexp_count(text_or_empty(), lit(f"[^{WHITESPACE_CHARS}]+")).cast(
        "long"
    )
    doc_sizes = materialize_as_parquet(
        docs.select(
            "doc_id",
            "source",
            _content_hash().alias("content"),
            word_count.alias("size"),
        )
    )
    sources = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("words"), count("*").alias("docs")
    )
    sources = (
        sources.orderBy(asc_nulls_last("source")).limit(MOST_SOURCES + 1).collect()
    )
    if len(sources) > MOST_SOURCES:
        raise ValueError(f"a mix takes at most {MOST_SOURCES} sources")

    source_weights = (
        [weights.get(row.source, 0) for row in sources]
        if isinstance(weights, Mapping)
        else cycle(weights)
    )
    targets = compute_source_targets(
        [(row.words, weight) for row, weight in zip(sources, source_weights)],
        budget_share,
        most_epochs,
    )
    shards = shards or max(_MIN_SHARDS, math.ceil(sum(targets) / SHARD_WORDS))
    words_per_block = max(1, sum(targets) // (shards * _BLOCKS_PER_SHARD))
    docs_per_range = min(
        _DOCS_PER_HASH_RANGE,
        1 + sum(row.docs for row in sources) // (8 * get_shuffle_partitions(spark)),
    )
    columns = {
        "source_no int": range(len(sources)),
        "name string": [row.source for row in sources],
        "source_size long": [row.words for row in sources],
        "target double": map(float, targets),
        "blocks long": [math.ceil(target / words_per_block) for target in targets],
        "stretches long": [math.ceil(row.docs / docs_per_range) for row in sources],
    }
    source_plan = create_local_dataframe(
        spark, zip(*columns.values(), strict=True), ", ".join(columns)
    )
    docs_with_plan = doc_sizes.join(
        broadcast(source_plan), col("source").eqNullSafe(col("name"))
    )
    streams = materialize_as_parquet(
        _with_offsets(docs_with_plan.drop("name", "blocks"), seed)
    )

    copies = _select_copies(streams, most_epochs).withColumn(
        "block", expr(f"begin DIV {words_per_block}")
    )
    block_assignments = assign_blocks_to_shards(
        source_plan.select("source_no", "blocks"), shards, seed
    )
    placements = materialize_as_parquet(
        copies.join(block_assignments, ["source_no", "block"])
    )

    # Non-empty documents have unique offsets within a source, so this key is unique even if ids are not.
    doc_key = ["source_no", "offset", "size"]
    selected_word_counts = placements.groupBy(doc_key).agg(F.sum("size").alias("taken"))
    non_empty_docs = streams.filter(col("size") > 0).join(
        selected_word_counts, doc_key, "left"
    )
    documents = union_by_name(
        [non_empty_docs, streams.filter(col("size") == 0)]
    ).fillna(0, "taken")
    shuffle_window = Window.partitionBy("shard").orderBy(
        xxhash64(lit(seed), *doc_key, "epoch"), *doc_key, "epoch"
    )
    position = (row_number().over(shuffle_window) - 1).alias("position")
    return Mixture(
        documents.select("doc_id", "source", "size", "source_size", "target", "taken"),
        placements.select(
            "shard", position, "doc_id", "content", "source", "size", "epoch"
        ),
    )


def apply_mixture(
    docs: DataFrame, mixture: Mixture, order_column: str | None = None
) -> DataFrame:
    """Return one row of ``docs`` per placement, with its original columns, sorted by position within each shard.

    If given, ``order_column`` is added or replaced with a sort key that increases across the whole mixture, so that
    downstream steps such as ``write_token_files`` can preserve the shuffled order.
    """
    keyed_docs = docs.select(
        struct("doc_id", _content_hash().alias("content")).alias("key"),
        struct("*").alias("doc"),
    )
    placements = mixture.placements.select(
        struct("doc_id", "content").alias("key"), "shard", "position"
    )
    deduplicated = keyed_docs.withColumn(
        "copy", row_number().over(Window.partitionBy("key").orderBy("key"))
    ).filter("copy = 1")
    mixed = (
        deduplicated.join(placements, "key")
        .repartition("shard")
        .sortWithinPartitions("shard", "position")
    )
    if order_column:
        mixed = mixed.withColumn(
            "doc",
            col("doc").withField(order_column, expr("shiftleft(shard, 32) + position")),
        )
    return mixed.select("doc.*")


def compute_source_targets(
    sources: Sequence[tuple[int, float]], budget_share: float, most_epochs: int
) -> list[Fraction]:
    """Compute each source's target word count from its ``(word count, weight)`` pair.

    The budget is allocated in proportion to weight. Each target is capped at ``most_epochs`` times the source's word
    count, and the excess is redistributed among the other sources in the same way until none exceeds its cap.
    """
    if any(weight < 0 for _, weight in sources):
        raise ValueError("weights must not be negative")
    budget = Fraction(str(budget_share)) * sum(num_words for num_words, _ in sources)
    active_sources = [
        (i, num_words, Fraction(str(weight)))
        for i, (num_words, weight) in enumerate(sources)
        if weight
    ]
    remaining_weight = sum(weight for *_, weight in active_sources)
    targets = [Fraction(0)] * len(sources)
    for i, num_words, weight in sorted(
        active_sources, key=lambda source: source[1] / source[2]
    ):
        targets[i] = min(
            Fraction(most_epochs * num_words), budget * weight / remaining_weight
        )
        budget = budget - targets[i]
        remaining_weight = remaining_weight - weight
    return targets


def _content_hash() -> Column:
    return xxhash64("source", isnull("source"), "text")


def _with_offsets(docs: DataFrame, seed: int) -> DataFrame:
    """Add ``offset``: the cumulative word count of the source's preceding documents in hash order.

    Each source's hash space is split into ``stretches`` ranges, so only the per-range totals go through a single
    task per source.
    """
    sort_hash = xxhash64(lit(seed), "doc_id", "content")
    range_index = floor((shiftright(sort_hash, 12) / 2.0**52 + 0.5) * col("stretches"))
    docs = docs.withColumn("stretch", range_index)

    def sum_preceding_sizes(
        partition_cols: list[str], *order_cols: Column | str
    ) -> Column:
        window = (
            Window.partitionBy(partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum("size").over(window) - col("size")

    keys = ["source_no", "stretch"]
    range_totals = docs.groupBy(keys).agg(F.sum("size").alias("size"))
    range_starts = range_totals.select(
        *keys, sum_preceding_sizes(["source_no"], "stretch").alias("start")
    )
    offset = col("start") + sum_preceding_sizes(keys, sort_hash, "doc_id", "content")
    return (
        docs.join(range_starts, keys)
        .withColumn("offset", offset)
        .drop("stretch", "stretches", "start")
    )


def _select_copies(streams: DataFrame, most_epochs: int) -> DataFrame:
    """Select the document copies to include, each with its ``epoch`` and ``begin`` offset in the source's stream.

    All copies that end within the target are selected. The remaining gap is filled greedily with subsequent
    documents that fit, unless overshooting with the very next document gets closer to the target.
    """
    size = col("size")
    target = col("target")
    begin = col("begin")
    copies = streams.filter(size > 0).withColumn(
        "epoch", explode(sequence(lit(0), lit(most_epochs - 1)))
    )
    copies = copies.withColumn(
        "begin", col("epoch") * col("source_size") + col("offset")
    )
    within_target = begin + size <= target

    source_window = Window.partitionBy("source_no").orderBy("offset")
    unbounded_window = source_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    filler_candidates = (
        copies.filter(~within_target & (begin - col("offset") < target))
        .withColumn("place", row_number().over(source_window))
        .filter(col("place") <= _MAX_FILLER_DOCS)
        .withColumns(
            {
                "sizes": collect_list(size).over(unbounded_window),
                "begin": F.min(begin).over(unbounded_window),
            }
        )
    )

    def compute_fill_end(sizes: Column) -> Column:
        return aggregate(
            sizes,
            begin,
            lambda acc, doc_size: when(
                acc + doc_size <= target, acc + doc_size
            ).otherwise(acc),
        )

    should_overshoot = begin + col("sizes")[0] - target < target - compute_fill_end(
        col("sizes")
    )
    filler_begin = compute_fill_end(F.slice("sizes", 1, col("place") - 1))
    fillers = filler_candidates.filter(
        when(should_overshoot, col("place") == 1).otherwise(
            filler_begin + size <= target
        )
    )
    return copies.filter(within_target).union(
        fillers.withColumn("begin", filler_begin).select(copies.columns)
    )
