"""General-purpose DataFrame helpers that scale to tables of any size."""

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    monotonically_increasing_id,
    shiftright,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickerframe.session import checkpoint

# Maximum number of rows to broadcast, assuming a narrow table.
BROADCAST_ROWS = 1_000_000

# monotonically_increasing_id stores the row number within a partition in this many low bits.
_ROW_BITS = 33


class NumberedRows(NamedTuple):
    """A DataFrame with a row index column, and its row count."""

    rows: DataFrame
    size: int


def broadcast_if_small(rows: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if ``row_count`` is within the broadcast limit; otherwise return ``rows`` unchanged."""
    return broadcast(rows) if row_count <= BROADCAST_ROWS else rows


def number_rows(
    rows: DataFrame, order: Sequence[Column | str], index_column: str
) -> NumberedRows:
    """Add a 0-based global row index in the given order, without moving all rows to a single partition.

    The rows are range-partitioned, sorted and checkpointed, which freezes the sampled partition bounds.
    A row's index is then its position in its partition plus the total size of the preceding partitions,
    so only one count per partition is collected.
    """
    sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    sorted_df = checkpoint(
        sorted_df.withColumn(index_column, monotonically_increasing_id())
    )
    partition_id = shiftright(index_column, _ROW_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (
                partition_sizes.get(i, 0)
                for i in range(max(partition_sizes, default=0) + 1)
            ),
            initial=0,
        )
    )
    offset = expr(f"array({', '.join(f'{value}L' for value in offsets)})")[partition_id]
    return NumberedRows(
        sorted_df.withColumn(
            index_column, offset + col(index_column) % (1 << _ROW_BITS)
        ),
        offsets[-1],
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so the optimizer knows its size."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
