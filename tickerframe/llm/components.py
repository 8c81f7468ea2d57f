"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, min_by, when, xxhash64

from tickerframe.session import materialize_as_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node that has an edge (``a``, ``b``) to another node.

    Each component is labelled deterministically with the ID of one of its nodes. In each iteration, a node takes the
    label with the smallest hash among itself and its neighbours, and the resulting self-loops are dropped. This shrinks
    both chains and clusters by a constant factor, so the number of iterations is logarithmic. Neighbours are partially
    aggregated before the shuffle, and adaptive query execution splits the skewed joins caused by high-degree nodes.
    """
    edges = materialize_as_parquet(_deduplicate_edges(edges))
    mappings = []
    while not mappings or not edges.isEmpty():
        endpoints = edges.select(explode(array("a", "b")).alias("node"), "a")
        mappings.append(
            materialize_as_parquet(
                endpoints.groupBy("node").agg(
                    min_by("a", xxhash64("a")).alias("component")
                )
            )
        )
        edges = materialize_as_parquet(
            _deduplicate_edges(
                map_to_components(
                    map_to_components(edges, "a", mappings[-1]), "b", mappings[-1]
                )
            )
        )
    components = mappings.pop()
    while mappings:
        components = map_to_components(mappings.pop(), "component", components)
    return components


def map_to_components(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component, leaving unmatched nodes unchanged."""
    mapping = components.select(
        col("node").alias(column), col("component").alias("new_name")
    )
    return (
        df.join(mapping, column, "left")
        .withColumn(column, coalesce("new_name", column))
        .select(df.columns)
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and duplicate edges, orienting each edge so that ``a`` is the node with the smaller hash."""
    is_ordered = xxhash64("a") < xxhash64("b")
    src, dst = (
        when(is_ordered, col(column)).otherwise(col(other_column))
        for column, other_column in ("ab", "ba")
    )
    return (
        edges.filter(col("a") != col("b"))
        .select(src.alias("a"), dst.alias("b"))
        .distinct()
    )
