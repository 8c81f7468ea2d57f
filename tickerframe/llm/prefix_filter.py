"""Exact prefix filtering to generate candidate pairs for a Jaccard similarity join.

With shingles sorted rarest first, two similar sets must share a shingle in their prefixes, and the larger the other
set, the earlier that shingle must appear (Xiao, Wang, Lin and Yu, 2008). Documents that share a passage but have
enough unique content are therefore never paired, no matter how many there are.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr, row_number, size, struct

from tickerframe.llm.joins import filter_duplicate_keys
from tickerframe.session import materialize_as_parquet


def find_candidate_pairs(shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Return cross-component candidate pairs ``a``, ``b``, including all that are at least ``percent``% similar.

    ``shingle_sets`` must have distinct rows of ``doc_id``, ``fingerprint``, ``component`` and ``shingles``. Matching
    runs at component level first, using the loosest size bounds of any member, so a large cluster of duplicates is
    never joined with itself.
    """
    prefix_index = materialize_as_parquet(_build_prefix_index(shingle_sets, percent))
    component_bounds = prefix_index.groupBy("shingle", "component").agg(
        F.min("size").alias("size"), F.max("reach").alias("reach")
    )

    def nest_columns(df: DataFrame, alias: str) -> DataFrame:
        return df.select(
            "shingle", struct(*(c for c in df.columns if c != "shingle")).alias(alias)
        )

    # Side a is the smaller set of a pair, so its maximum partner size (reach) must be at least its own size.
    can_be_smaller = col("reach") >= col("size")
    join_condition = (col("a.component") != col("b.component")) & _passes_size_filter()
    component_matches = (
        nest_columns(component_bounds.filter(can_be_smaller), "a")
        .join(nest_columns(prefix_index, "b"), "shingle")
        .filter(join_condition)
    )
    members = nest_columns(prefix_index.filter(can_be_smaller), "a").withColumn(
        "component", col("a.component")
    )
    pairs = component_matches.select("shingle", "a.component", "b").join(
        members, ["shingle", "component"]
    )
    is_smaller = struct("a.size", "a.doc_id") < struct("b.size", "b.doc_id")
    return (
        pairs.filter(is_smaller & _passes_size_filter())
        .selectExpr("a.doc_id AS a", "b.doc_id AS b")
        .distinct()
    )


def _passes_size_filter() -> Column:
    return (col("a.size") <= col("b.reach")) & (col("b.size") <= col("a.reach"))


def _build_prefix_index(shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Index each set's prefix: the shingles that could be the rarest one it shares with a similar set.

    ``reach`` is the maximum size of that other set, assuming all the more frequent shingles are shared too.
    """
    shingles = shingle_sets.select(
        "doc_id",
        "fingerprint",
        "component",
        size("shingles").alias("size"),
        explode("shingles").alias("shingle"),
    )
    frequency_window = Window.partitionBy("doc_id", "fingerprint").orderBy(
        desc("count"), "shingle"
    )
    ranked = filter_duplicate_keys(shingles, "shingle").withColumn(
        "remaining", row_number().over(frequency_window)
    )
    max_partner_size = expr(f"remaining * {100 + percent}L DIV {percent} - size").alias(
        "reach"
    )
    entries = ranked.select("shingle", "doc_id", "component", "size", max_partner_size)
    return entries.filter(100 * col("reach") >= percent * col("size").cast("long"))
