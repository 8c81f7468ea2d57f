"""Near-duplicate detection using LSH banding, with every match verified against the full shingle sets."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_intersect, coalesce, col, explode, size, struct

from tickerframe.llm.arrays import (
    to_binary_array,
    to_list_array,
    sum_segments,
    mix_hash64,
)
from tickerframe.llm.components import connected_components, map_to_components
from tickerframe.llm.joins import (
    filter_duplicate_keys,
    salted_join,
    split_by_bloom_filter,
    with_group_stats,
)
from tickerframe.llm.prefix_filter import find_candidate_pairs
from tickerframe.llm.sketches import (
    compute_band_hashes,
    compute_shingle_sets,
    compute_similarity_sketches,
)
from tickerframe.llm.texts import map_texts
from tickerframe.session import materialize_as_parquet

BAND_SIZE = 5
MAX_MISS_PROBABILITY = 1e-6


def find_near_duplicates(
    docs: DataFrame, percent: int = 80, width: int = 5
) -> DataFrame:
    """Cluster documents into connected components, linking pairs with Jaccard similarity of at least ``percent``%.

    Text is split on whitespace and A-Z is lowercased. Each document is represented by its set of distinct
    ``width``-word shingles.

    1. Sketch every document and collapse documents with identical shingle sets into one representative.
    2. Split the sketches into enough LSH bands that a pair at the threshold is missed with probability at most
       ``MAX_MISS_PROBABILITY``.
    3. Verify each bucket member against the bucket's centre, which links a cluster of duplicates with one
       comparison per member.
    4. Run an exact prefix filter on buckets whose other members still span several components, and verify the
       resulting candidates. Buckets are never capped or expanded into all pairs.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component)
    and ``kept``.

    A text with fewer than ``width`` words has a single shingle. A text with no words (null, empty or blank) has no
    shingles and is never linked. Rows with a null id are never linked either; they are kept and get a null
    ``component_id``. Rows that share an id are treated as one document, which can match on any of their texts.
    Other columns are ignored, and empty input gives empty output.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be from 1 to 100")
    texts = docs.select(col("doc_id").cast("long"), "text")
    sketch_fn = partial(
        _compute_sketches, width=width, bands=compute_band_count(percent)
    )
    sketch_col = map_texts(
        lambda: sketch_fn, "n_shingles long, fingerprint binary, buckets array<long>"
    )
    sketches = materialize_as_parquet(
        texts.select("doc_id", sketch_col.alias("summary")).select(
            "doc_id", "summary.*"
        )
    )

    is_linkable = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    duplicates = with_group_stats(
        sketches.filter(is_linkable).select("doc_id", "fingerprint"),
        ["fingerprint"],
        least_size=2,
    )
    duplicates = materialize_as_parquet(
        duplicates.filter(col("doc_id") != col("leader"))
    )
    representatives = sketches.filter(is_linkable).join(
        duplicates, ["doc_id", "fingerprint"], "left_anti"
    )
    members = materialize_as_parquet(_get_bucket_members(representatives))

    shingles = map_texts(
        lambda: partial(_compute_shingle_lists, width=width), "array<long>"
    ).alias("shingles")
    shingle_sets = materialize_as_parquet(
        split_by_bloom_filter(texts, members)[0].select("doc_id", shingles)
    )
    centre_pairs = (
        members.selectExpr("centre AS a", "doc_id AS b").filter("a <> b").distinct()
    )
    edges = _verify_candidate_pairs(centre_pairs, shingle_sets, percent).union(
        duplicates.select("leader", "doc_id")
    )
    components = materialize_as_parquet(connected_components(edges))

    unresolved = materialize_as_parquet(
        _get_unresolved_sets(members, components, shingle_sets)
    )
    new_edges = materialize_as_parquet(
        _verify_candidate_pairs(
            find_candidate_pairs(unresolved, percent), shingle_sets, percent
        )
    )
    if not new_edges.isEmpty():
        components = materialize_as_parquet(_merge_components(components, new_edges))

    component_leaders = with_group_stats(
        components.withColumnRenamed("node", "doc_id"), ["component"]
    )
    component_id = coalesce("leader", "doc_id")
    is_kept = component_id.eqNullSafe(col("doc_id"))
    clustered = sketches.join(component_leaders, "doc_id", "left")
    return clustered.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_kept.alias("kept"),
    )


def remove_near_duplicates(
    docs: DataFrame, percent: int = 80, width: int = 5
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as kept, with all their columns.

    Rows that share an id are deduplicated to the first by text order. Only candidates for removal are shuffled.
    """
    row_counts = (
        find_near_duplicates(docs, percent, width)
        .dropna(subset="doc_id")
        .groupBy("doc_id", "kept")
        .count()
    )
    affected_ids = materialize_as_parquet(
        row_counts.filter(~col("kept") | (col("count") > 1))
    )
    candidates, unaffected = split_by_bloom_filter(docs, affected_ids)
    candidates = candidates.join(
        affected_ids.filter(~col("kept")), "doc_id", "left_anti"
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    ranked = candidates.select(
        struct(*docs.columns).alias("doc"), row_number.alias("place")
    )
    return unaffected.union(
        ranked.filter("place = 1 OR doc.doc_id IS NULL").select("doc.*")
    )


def compute_band_count(percent: int) -> int:
    """Return the number of LSH bands needed to keep the miss rate at ``percent`` within ``MAX_MISS_PROBABILITY``."""
    return math.ceil(
        math.log(MAX_MISS_PROBABILITY)
        / math.log(max(1 - (percent / 100) ** BAND_SIZE, MAX_MISS_PROBABILITY))
    )


def _get_bucket_members(sketches: DataFrame) -> DataFrame:
    """Return ``bucket``, ``doc_id`` and ``centre`` for LSH buckets with at least two members.

    The centre is the member with the most collisions across all its bands, and so the closest to the common source.
    """
    banded = sketches.select("doc_id", explode("buckets").alias("bucket"))
    collision_count = F.sum("count").over(Window.partitionBy("doc_id"))
    members = materialize_as_parquet(
        filter_duplicate_keys(banded, "bucket").select(
            "bucket", "doc_id", (-collision_count).alias("remoteness")
        )
    )
    with_centres = with_group_stats(
        members, ["bucket"], order=struct("remoteness", "doc_id")
    )
    return with_centres.select("bucket", "doc_id", col("leader.doc_id").alias("centre"))


def _verify_candidate_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    """Return the pairs ``a``, ``b`` whose exact Jaccard similarity meets the threshold. ``a`` may be skewed."""
    left, right = (
        shingle_sets.select(
            col("doc_id").alias(side), col("shingles").alias(f"set_{side}")
        )
        for side in "ab"
    )
    joined = salted_join(
        materialize_as_parquet(pairs), left, ["a"], spread_by="b"
    ).join(right, "b")
    intersection_size = size(array_intersect("set_a", "set_b")).cast("long")
    total_size = size("set_a").cast("long") + size("set_b")
    return joined.filter(
        (100 + percent) * intersection_size >= percent * total_size
    ).select("a", "b")


def _get_unresolved_sets(
    members: DataFrame, components: DataFrame, shingle_sets: DataFrame
) -> DataFrame:
    """Return the shingle sets of documents that share a bucket with an uncompared document from another component."""
    non_centres = members.filter(col("doc_id") != col("centre")).withColumn(
        "component", col("doc_id")
    )
    non_centres = materialize_as_parquet(
        map_to_components(non_centres, "component", components)
    )
    mixed_buckets = (
        non_centres.groupBy("bucket")
        .agg((F.min("component") < F.max("component")).alias("divided"))
        .filter("divided")
    )
    unresolved = (
        salted_join(non_centres, mixed_buckets, ["bucket"], spread_by="doc_id")
        .select("doc_id", "component")
        .distinct()
    )
    return (
        shingle_sets.join(unresolved, "doc_id")
        .distinct()
        .withColumn("fingerprint", F.hash("shingles"))
    )


def _merge_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the components connected by new edges, treating each existing component as a single node."""
    merge_mapping = materialize_as_parquet(
        connected_components(
            map_to_components(
                map_to_components(edges, "a", components), "b", components
            )
        )
    )
    return (
        map_to_components(components, "component", merge_mapping)
        .union(merge_mapping)
        .distinct()
    )


def _compute_sketches(texts: pa.Array, width: int, bands: int) -> pa.Array:
    shingles, offsets = compute_shingle_sets(texts, width)
    fingerprints = np.column_stack(
        [sum_segments(shingles, offsets), sum_segments(mix_hash64(shingles), offsets)]
    )
    buckets = compute_band_hashes(
        compute_similarity_sketches(shingles, offsets, bands * BAND_SIZE), BAND_SIZE
    ).view(np.int64)
    row_offsets = np.arange(len(offsets))
    columns = (
        np.diff(offsets),
        to_binary_array(fingerprints, 2 * row_offsets),
        to_list_array(buckets.ravel(), bands * row_offsets),
    )
    return pa.StructArray.from_arrays(columns, ["n_shingles", "fingerprint", "buckets"])


def _compute_shingle_lists(texts: pa.Array, width: int) -> pa.Array:
    shingles, offsets = compute_shingle_sets(texts, width)
    return to_list_array(shingles.view(np.int64), offsets)
