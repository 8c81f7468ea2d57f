"""Dealing blocks of several sources to shards at random but with exact totals, in SQL functions alone."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_sort,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    element_at,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    pmod,
    sequence,
    shiftrightunsigned,
    size,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

# A prime above every quota, so that multiplying by it permutes a source's blocks.
_PRIME = 2**31 - 1

# The nodes are spread over the cluster again after this many levels.
_LEVELS_PER_STAGE = 8


def assign_blocks_to_shards(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """``shard``, ``source_no`` and ``block`` for every block, from ``source_no`` and its number of ``blocks``.

    The root of a binary tree holds all shards and all quotas. A node hands half of its shards and their share of
    its blocks to each child, and the split by source is one multivariate hypergeometric draw. The leaves are thus
    distributed as if all blocks had been shuffled and cut into equal shards, though no step looks at single blocks.
    A node's blocks of a source are a range of slots, and slots are permuted into blocks at the end, so shards are
    disjoint and together complete.
    """
    slots = struct(
        "source_no",
        lit(0).cast("long").alias("first"),
        col("blocks").cast("long").alias("count"),
    )
    root = quotas.filter(col("blocks") > 0).agg(
        array_sort(collect_list(slots)).alias("slots")
    )
    nodes = root.select(
        lit(0).cast("long").alias("shard"),
        lit(shards).cast("long").alias("shards"),
        "slots",
    )
    for level in range((shards - 1).bit_length()):
        nodes = _split_nodes(
            (
                nodes
                if level == 0 or level % _LEVELS_PER_STAGE
                else nodes.repartition("shard")
            ),
            seed,
        )

    ranges = (
        nodes.repartition("shard")
        .select("shard", inline("slots"))
        .join(quotas, "source_no")
    )
    slot = explode(sequence("first", col("first") + col("count") - 1))
    shift = pmod(xxhash64(lit(seed), "source_no"), col("blocks"))
    block = (col("slot") * (_PRIME % col("blocks")) + shift) % col("blocks")
    return ranges.withColumn("slot", slot).select(
        "shard", "source_no", block.alias("block")
    )


def sample_hypergeometric(
    total: Column, marked: Column, drawn: Column, key: Column
) -> Column:
    """How many of ``marked`` items are among ``drawn`` out of ``total``; the draw depends on ``key`` alone.

    The count whose log chance plus Gumbel noise is greatest has exactly the wanted law. Log chances follow from the
    ratio of neighbouring ones; counts further out than Hoeffding's bound for a chance of 1e-21 are not visited.
    """
    mean = coalesce(try_divide(drawn.cast("double") * marked, total), lit(0.0))
    reach = 5 * sqrt(least(marked, drawn))
    low = greatest(lit(0), drawn - (total - marked), floor(mean - reach))
    high = least(marked, drawn, ceil(mean + reach))

    def visit(best: Column, count: Column) -> Column:
        more = (marked - count + 1.0) * (drawn - count + 1.0)
        fewer = count.cast("double") * (total - marked - drawn + count)
        log_chance = when(
            best.choice >= 0, best.log_chance + log(more / fewer)
        ).otherwise(0.0)
        uniform = (shiftrightunsigned(xxhash64(key, count), 12) + 0.5) / 2.0**52
        noisy = log_chance - log(-log(uniform))
        choice = when(noisy > best.noisy, count).otherwise(best.choice).alias("choice")
        return struct(
            log_chance.alias("log_chance"),
            greatest(noisy, best.noisy).alias("noisy"),
            choice,
        )

    start = expr("struct(0D AS log_chance, double('-inf') AS noisy, -1L AS choice)")
    return aggregate(sequence(low, high), start, visit).choice


def _split_nodes(nodes: DataFrame, seed: int) -> DataFrame:
    """The children of every node. A leaf has only one, which is itself."""
    left_shards = expr("shards DIV 2")
    total = aggregate(
        "slots", lit(0).cast("long"), lambda sofar, slots: sofar + slots["count"]
    )

    def draw(state: Column, slots: Column) -> Column:
        """Draw one source's share of the left child, given the shares of the sources before it."""
        key = xxhash64(lit(seed), "shard", "shards", slots.source_no)
        wanted = state.wanted - element_at(state.shares, -1)
        shares = array_append(
            state.shares,
            sample_hypergeometric(state.total, slots["count"], wanted, key),
        )
        return struct(
            (state.total - slots["count"]).alias("total"),
            wanted.alias("wanted"),
            shares.alias("shares"),
        )

    wanted = call_function("div", total * left_shards, col("shards"))
    start = struct(
        total.alias("total"), wanted.alias("wanted"), expr("array(0L) AS shares")
    )
    drawn = nodes.withColumn(
        "shares", F.slice(aggregate("slots", start, draw).shares, 2, size("slots"))
    )

    def child(
        shard: Column, shards: Column, part: Callable[[Column, Column], Column]
    ) -> Column:
        slots = F.filter(
            zip_with("slots", "shares", part), lambda slots: slots["count"] > 0
        )
        return struct(
            shard.alias("shard"), shards.alias("shards"), slots.alias("slots")
        )

    def rest(slots: Column, share: Column) -> Column:
        return slots.withField("first", slots["first"] + share).withField(
            "count", slots["count"] - share
        )

    left = child(
        col("shard"), left_shards, lambda slots, share: slots.withField("count", share)
    )
    right = child(col("shard") + left_shards, col("shards") - left_shards, rest)
    return drawn.select(inline(array(left, right))).filter(col("shards") > 0)
