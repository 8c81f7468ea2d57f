"""Export any table with a ``symbol`` column as CSV files with headers, for tools that cannot read Parquet."""

import math
import uuid
from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    nullif,
    replace,
    spark_partition_id,
)
from pyspark.sql.types import StructType

from tickerframe.operators.selection import Selection
from tickerframe.sources import csv_format
from tickerframe.sources.files import Folder, CommitLog
from tickerframe.sources.symbol_files import percent_encoded, write_named_files

# Values may contain line breaks, so files are not splittable and each is read by a single task.
ROWS_PER_FILE = 50_000

# Hive's partition directory placeholder for a null or empty value.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

_SMALL_FILE_BYTES = 2**20
_SMALL_FILES_PER_TASK = 100
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class CsvExport:
    """A directory with one subdirectory per export. Each symbol is read from the latest committed export containing it."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._journal = CommitLog(spark, f"{path}/journal")

    def write_by_symbol(self, df: DataFrame) -> None:
        """Write a ``stock=<symbol>`` partition for each symbol in ``df``, leaving all other symbols untouched.

        Tasks write directly to the final paths, because a partitioned write would move each directory serially on commit.
        """
        columns = self.schema.names
        # Rebalancing produces one file per symbol, but splits symbols that are too large for a single task.
        rebalanced_df = (
            df.select(*columns)
            .hint("rebalance", "symbol")
            .sortWithinPartitions("symbol")
        )
        partition_value = percent_encoded(
            coalesce(nullif("symbol", lit("")), lit(_NULL_PARTITION_VALUE))
        )
        # Escape asterisks, which readers would interpret as glob wildcards.
        partition_value = replace(partition_value, lit("*"), lit("%2A"))
        file_path = concat(
            lit("stock="),
            partition_value,
            lit("/part-"),
            spark_partition_id().cast("string"),
            lit(".csv"),
        )
        self._export(
            lambda output_dir: write_named_files(
                rebalanced_df, output_dir, file_path, columns, columns, quoteAll="true"
            ),
            by_symbol=True,
        )

    def write_combined(self, df: DataFrame) -> None:
        """Overwrite all exported data with ``df``, unpartitioned, in files of at most ``ROWS_PER_FILE`` rows."""
        options = {
            **csv_format.WRITE_OPTIONS,
            "quoteAll": True,
            "maxRecordsPerFile": ROWS_PER_FILE,
        }
        self._export(
            df.select(*self.schema.names).write.options(**options).csv, by_symbol=False
        )

    def read(self) -> DataFrame:
        """Read the exported rows as written, except that null strings become empty strings.

        Only the latest partition of each symbol is scanned.
        """
        commit = self._journal.latest()
        if not commit:
            raise FileNotFoundError(f"no finished export in {self.path}")
        # An explicit line separator stops the parser from normalizing line breaks inside values.
        options = {
            **csv_format.READ_OPTIONS,
            "lineSep": "\n",
            "recursiveFileLookup": "true",
        }
        reader = self.spark.read.schema(self.schema).options(**options)
        current_paths = self._current_folders(commit["by_symbol"])
        df = self._read_folders(
            reader, current_paths, commit.get("file_count", 0)
        ).fillna("")
        if commit["combined"]:
            base_df = reader.csv(f"{self.path}/{commit['combined']}").fillna("")
            unchanged_df = (
                Selection.of(base_df.select("symbol").distinct())
                .absent_from(df)
                .pick(base_df)
                if current_paths
                else base_df
            )
            df = df.unionByName(unchanged_df)
        return df

    def _read_folders(
        self, reader: DataFrameReader, paths: list[str], file_count: int
    ) -> DataFrame:
        """Read CSV directories, capping listing parallelism and coalescing small files.

        By default, Spark starts one listing task per directory and one read task for every few files, however small.
        It assigns files to partitions by size, so large files are read separately; coalescing would put them all in one task.
        """
        conf = self.spark.conf
        min_partitions = 2 * self.spark.sparkContext.defaultParallelism
        original_parallelism = conf.get(_LISTING_PARALLELISM_KEY)
        conf.set(
            _LISTING_PARALLELISM_KEY, min(int(original_parallelism), min_partitions)
        )
        try:
            df = reader.csv(paths)
        finally:
            conf.set(_LISTING_PARALLELISM_KEY, original_parallelism)
        is_small_file = col("_metadata.file_size") < _SMALL_FILE_BYTES
        num_partitions = max(
            min_partitions, math.ceil(file_count / _SMALL_FILES_PER_TASK)
        )
        return df.filter(~is_small_file).unionByName(
            df.filter(is_small_file).coalesce(num_partitions)
        )

    def _current_folders(self, export_ids: Sequence[str]) -> list[str]:
        """Return each export's root path, or only its current partitions if a later export supersedes any."""
        export_paths = [
            f"{self.path}/{export_id}" for export_id in reversed(export_ids)
        ]
        if len(export_paths) == 1:
            return export_paths
        read_paths, seen_partitions = [], set()
        for path in export_paths:
            partition_names = [
                name
                for name in Folder(self.spark, path).names()
                if name.startswith("stock=")
            ]
            current_paths = [
                f"{path}/{name}"
                for name in partition_names
                if unquote(name) not in seen_partitions
            ]
            read_paths += (
                [path] if len(current_paths) == len(partition_names) else current_paths
            )
            seen_partitions.update(map(unquote, partition_names))
        return read_paths

    def _export(self, write_fn: Callable[[str], int | None], by_symbol: bool) -> None:
        latest_version = self._journal.latest_no()
        export_id = uuid.uuid4().hex
        file_count = write_fn(f"{self.path}/{export_id}")
        previous_commit = self._journal.read(latest_version) or {
            "combined": None,
            "by_symbol": [],
        }
        updates = (
            {"by_symbol": [*previous_commit["by_symbol"], export_id]}
            if by_symbol
            else {"combined": export_id, "by_symbol": []}
        )
        updates["file_count"] = (
            previous_commit.get("file_count", 0) + file_count if by_symbol else 0
        )
        self._journal.add(previous_commit | updates, after=latest_version)
