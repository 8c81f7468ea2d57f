"""Partitioned Parquet tables with atomic commits.

Spark's overwrite modes delete before they finish writing, so a failure in between loses the table.
Here every change is an ordinary partitioned write into a new folder, followed by one small commit
log record that lists the active partition folders. Until that record exists, readers see the previous
snapshot. Nothing is ever deleted, so a DataFrame that was read earlier stays valid.
"""

import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field
from functools import cached_property
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from tickerframe.functions.dates import format_month
from tickerframe.operators.frames import create_local_dataframe, union_by_name
from tickerframe.operators.selection import Selection
from tickerframe.session import checkpoint
from tickerframe.sources.files import Folder, CommitLog

PARTITION = "part"

# A partition is compacted when a commit leaves it with more folders than this.
MOST_FOLDERS = 16

# Up to this many symbols are replaced by soft-deleting their old rows; for more, rewriting their buckets is cheaper.
MOST_HIDDEN = 100

# Above this bucket count, skipping the shuffle would create many small files, as each task writes to every bucket.
MAX_BUCKETS_IN_PLACE = 8


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema, key and partitioning.

    With ``by_symbol``, the table is partitioned by a hash bucket of the symbol and sorted by symbol within
    each file. A single symbol can then be read or replaced without the millions of tiny folders
    that partitioning by the symbol itself would create. With ``month_of`` it is also partitioned by
    the month of that column, so a daily update rewrites only recent months.
    """

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    by_symbol: bool = False
    month_of: str | None = None


class BatchId(NamedTuple):
    """Identifies a batch so that replays are idempotent. Batch numbers must increase within a source."""

    source: str
    number: int = 0


@dataclass
class _TableSnapshot:
    """A commit log record: folders per partition, soft-deleted symbols per folder and the last batch per source."""

    buckets: int
    folders: dict[str, list[str]] = field(default_factory=dict)
    hidden: dict[str, list[str]] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)
    version: int = 0

    def has_taken(self, batch: BatchId | None) -> bool:
        return batch is not None and batch.number <= self.batches.get(batch.source, -1)


class StoredTable:
    """A table under ``root`` that supports concurrent readers and a single writer.

    ``buckets`` applies only when the table is first written; the default scales with the cluster size.

    Writes shuffle rows by partition. If the input is already evenly distributed across well-sized tasks,
    ``in_place`` skips that shuffle, unless the table has more than ``MAX_BUCKETS_IN_PLACE`` buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        spec: TableSpec,
        buckets: int | None = None,
    ):
        self.spark = spark
        self.spec = spec
        self.path = f"{root}/{spec.name}"
        self._buckets = buckets

    @cached_property
    def _journal(self) -> CommitLog:
        return CommitLog(self.spark, f"{self.path}/journal")

    def version(self) -> int:
        """Return the number of commits so far, or 0 if no write has completed."""
        return self._journal.latest_no()

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.version() > 0

    def notes(self) -> dict[str, Any]:
        """Return the metadata recorded by the last ``write``."""
        return self._state().notes

    def has_taken(self, batch: BatchId) -> bool:
        """Return whether ``batch`` has been committed since the last ``write``."""
        return self._state().has_taken(batch)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the latest or a given version. Raise ``FileNotFoundError`` if the table was never written."""
        snapshot = self._state(version)
        if not snapshot.version:
            raise FileNotFoundError(f"no finished table at {self.path}")
        return self._scan(snapshot, snapshot.folders)

    def read_or_empty(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if the table was never written."""
        snapshot = self._state()
        return self._scan(snapshot, snapshot.folders)

    def read_symbols(self, symbols: DataFrame | Sequence[str]) -> DataFrame:
        """Read the rows for the given symbols, scanning only their buckets."""
        snapshot = self._state()
        if isinstance(symbols, DataFrame):
            return Selection.of(symbols).pick(
                self._scan(snapshot, self._partitions_of_symbols(snapshot, symbols))
            )
        partitions = self._partitions_of_symbols(snapshot, self._listed(symbols))
        return self._scan(snapshot, partitions).filter(col("symbol").isin(*symbols))

    def read_since(self, starts: DataFrame) -> DataFrame:
        """Read each ``symbol``'s rows on or after its ``read_from``, scanning only those buckets and months."""
        snapshot = self._state()
        min_month = dict(
            starts.groupBy(_bucket_column(snapshot))
            .agg(format_month(F.min("read_from")))
            .collect()
        )
        parts = (partition.partition("_") for partition in snapshot.folders)
        recent = [
            f"{bucket}_{month}"
            for bucket, _, month in parts
            if bucket in min_month and month >= min_month[bucket]
        ]
        df = self._scan(snapshot, recent).join(
            starts.select("symbol", "read_from"), "symbol"
        )
        return df.filter(col(self.spec.month_of) >= col("read_from")).drop("read_from")

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read the partitions that the rows of ``df`` map to."""
        snapshot = self._state()
        return self._scan(snapshot, self._partitions_of_rows(snapshot, df))

    def write(
        self, df: DataFrame, notes: dict[str, Any] | None = None, in_place: bool = False
    ) -> None:
        """Overwrite the whole table."""
        previous = self._state()
        self._commit(
            _TableSnapshot(
                previous.buckets, notes=notes or {}, version=previous.version
            ),
            df,
            in_place=in_place,
        )

    def append(
        self, df: DataFrame, batch: BatchId | None = None, in_place: bool = False
    ) -> None:
        """Append rows without modifying existing files."""
        snapshot = self._state()
        if not snapshot.has_taken(batch):
            self._commit(snapshot, df, batch=batch, in_place=in_place)

    def append_new(self, df: DataFrame, batch: BatchId | None = None) -> None:
        """Append only the rows whose key is not already in the table."""
        if self.exists():
            df = checkpoint(self._conform(df))
            df = df.join(self.read_near(df), list(self.spec.key), "left_anti")
        self.append(df, batch)

    def upsert(
        self, df: DataFrame, batch: BatchId | None = None, in_place: bool = False
    ) -> None:
        """Insert rows, replacing existing rows that have the same key."""
        key = list(self.spec.key)
        self._rewrite(
            df,
            lambda old, new: old.join(new, key, "left_anti").unionByName(new),
            batch,
            in_place,
        )

    def merge(
        self,
        df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        batch: BatchId | None = None,
        in_place: bool = False,
    ) -> None:
        """Merge rows that are unique by key; ``combine`` reduces the new and existing rows to one per key."""
        self._rewrite(
            df, lambda old, new: combine(old.unionByName(new)), batch, in_place
        )

    def replace_symbols(self, df: DataFrame, symbols: Sequence[str] = ()) -> None:
        """Replace all existing rows for the symbols in ``df`` or ``symbols`` with the rows of ``df``.

        For a few symbols, new rows go to new folders and old rows are soft-deleted, so no other row is rewritten.
        """
        snapshot = self._state()
        new_df = checkpoint(self._conform(df))
        symbols_df = new_df.select("symbol").union(self._listed(symbols)).distinct()
        affected_partitions = self._partitions_of_symbols(snapshot, symbols_df)
        if (
            len(
                symbols_to_hide := [
                    row.symbol for row in symbols_df.take(MOST_HIDDEN + 1)
                ]
            )
            <= MOST_HIDDEN
        ):
            for folder in (
                folder
                for partition in affected_partitions
                for folder in snapshot.folders[partition]
            ):
                snapshot.hidden[folder] = sorted(
                    {*snapshot.hidden.get(folder, ()), *symbols_to_hide}
                )
            self._commit(snapshot, new_df)
        else:
            existing_df = self._scan(snapshot, affected_partitions)
            retained_df = (
                Selection.of(existing_df.select("symbol").distinct())
                .absent_from(symbols_df)
                .pick(existing_df)
            )
            self._commit(
                snapshot, retained_df.unionByName(new_df), replaced=affected_partitions
            )

    def compact(self, max_folders: int = 1) -> None:
        """Rewrite the partitions that appends and replacements have spread over more than ``max_folders`` folders."""
        snapshot = self._state()
        if fragmented := [
            partition
            for partition, folders in snapshot.folders.items()
            if len(folders) > max_folders
        ]:
            self._commit(
                snapshot, self._scan(snapshot, fragmented), replaced=fragmented
            )

    def unused_folders(self) -> list[str]:
        """List the folders that the current version no longer references, for a retention job to remove."""
        in_use = {
            folder.split("/")[0]
            for folders in self._state().folders.values()
            for folder in folders
        }
        data_path = f"{self.path}/data"
        return [
            f"{data_path}/{name}"
            for name in Folder(self.spark, data_path).names()
            if name not in in_use
        ]

    def _rewrite(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch: BatchId | None,
        in_place: bool,
    ) -> None:
        """Rewrite only the partitions that the rows of ``df`` map to."""
        snapshot = self._state()
        if snapshot.has_taken(batch):
            return
        if not snapshot.folders:
            self._commit(snapshot, df, batch=batch, in_place=in_place)
            return
        new_df = checkpoint(self._conform(df))
        affected = self._partitions_of_rows(snapshot, new_df)
        self._commit(
            snapshot,
            merge_fn(self._scan(snapshot, affected), new_df),
            replaced=affected,
            batch=batch,
            in_place=in_place,
        )

    def _commit(
        self,
        snapshot: _TableSnapshot,
        df: DataFrame,
        replaced: Iterable[str] = (),
        batch: BatchId | None = None,
        in_place: bool = False,
    ) -> None:
        new_folders = self._write_files(snapshot, self._conform(df), in_place)
        for partition in replaced:
            for folder in snapshot.folders.pop(partition, ()):
                snapshot.hidden.pop(folder, None)
        for partition, folder in new_folders.items():
            snapshot.folders.setdefault(partition, []).append(folder)
        if batch is not None:
            snapshot.batches[batch.source] = batch.number
        self._journal.add(
            {**asdict(snapshot), "version": snapshot.version + 1},
            after=snapshot.version,
        )
        if any(len(folders) > MOST_FOLDERS for folders in snapshot.folders.values()):
            self.compact(MOST_FOLDERS)

    def _write_files(
        self, snapshot: _TableSnapshot, df: DataFrame, in_place: bool
    ) -> dict[str, str]:
        write_id = uuid.uuid4().hex
        path = f"{self.path}/data/{write_id}"
        if not self.spec.by_symbol:
            df.write.parquet(path)
            return {"": write_id}
        df = df.withColumn(PARTITION, self._partition(snapshot))
        if not in_place or snapshot.buckets > MAX_BUCKETS_IN_PLACE:
            # Rebalancing keeps the file count per partition low while splitting partitions skewed by a hot symbol.
            df = df.hint("rebalance", PARTITION)
        sorted_df = df.sortWithinPartitions(
            *dict.fromkeys((PARTITION, "symbol", *self.spec.key))
        )
        sorted_df.write.partitionBy(PARTITION).parquet(path, compression="zstd")
        prefix = f"{PARTITION}="
        entries = Folder(self.spark, path).names()
        return {
            entry.removeprefix(prefix): f"{write_id}/{entry}"
            for entry in entries
            if entry.startswith(prefix)
        }

    def _scan(self, snapshot: _TableSnapshot, partitions: Iterable[str]) -> DataFrame:
        paths_by_hidden_symbols = defaultdict(list)
        for folder in (
            folder
            for name in sorted(partitions)
            for folder in snapshot.folders.get(name, ())
        ):
            paths_by_hidden_symbols[tuple(snapshot.hidden.get(folder, ()))].append(
                f"{self.path}/data/{folder}"
            )
        reader = self.spark.read.schema(self.spec.schema).option(
            "recursiveFileLookup", True
        )
        scans = [
            (
                reader.parquet(*paths).filter(~col("symbol").isin(*hidden))
                if hidden
                else reader.parquet(*paths)
            )
            for hidden, paths in paths_by_hidden_symbols.items()
        ]
        return union_by_name(scans) if scans else reader.parquet().limit(0)

    def _state(self, version: int | None = None) -> _TableSnapshot:
        record = (
            self._journal.latest() if version is None else self._journal.read(version)
        )
        return (
            _TableSnapshot(**record)
            if record
            else _TableSnapshot(self._buckets or self._default_buckets())
        )

    def _default_buckets(self) -> int:
        """Return about one bucket per core, or fewer if the table is also partitioned by month."""
        cores = self.spark.sparkContext.defaultParallelism
        return max(2, cores // 4 if self.spec.month_of else cores)

    def _conform(self, df: DataFrame) -> DataFrame:
        column_types = {
            f"`{column.name}`": column.dataType.simpleString()
            for column in self.spec.schema
        }
        return df.selectExpr(
            *(
                f"CAST({name} AS {dtype}) AS {name}"
                for name, dtype in column_types.items()
            )
        )

    def _listed(self, symbols: Sequence[str]) -> DataFrame:
        return create_local_dataframe(
            self.spark, [(symbol,) for symbol in symbols], "symbol string"
        )

    def _partition(self, snapshot: _TableSnapshot) -> Column:
        month_cols = (
            [format_month(col(self.spec.month_of))] if self.spec.month_of else []
        )
        return concat_ws("_", _bucket_column(snapshot), *month_cols)

    def _partitions_of_rows(self, snapshot: _TableSnapshot, df: DataFrame) -> set[str]:
        can_prune = self.spec.by_symbol and snapshot.folders
        return (
            _collect_partition_values(df, self._partition(snapshot))
            if can_prune
            else set(snapshot.folders)
        )

    def _partitions_of_symbols(
        self, snapshot: _TableSnapshot, symbols: DataFrame
    ) -> set[str]:
        if not self.spec.by_symbol:
            return set(snapshot.folders)
        buckets = _collect_partition_values(symbols, _bucket_column(snapshot))
        return {
            partition
            for partition in snapshot.folders
            if partition.split("_")[0] in buckets
        }


def _bucket_column(snapshot: _TableSnapshot) -> Column:
    return pmod(xxhash64("symbol"), lit(snapshot.buckets)).cast("string")


def _collect_partition_values(df: DataFrame, partition_col: Column) -> set[str]:
    """Collect the distinct partition values to the driver; there are at most buckets times months of them."""
    return {row[0] for row in df.select(partition_col).distinct().collect()}
