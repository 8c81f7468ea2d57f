from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when
from pyspark.sql.types import StructType

from tickerframe.operators.sentiment import merge_totals
from tickerframe.sources import tables
from tickerframe.sources.files import CommitLog
from tickerframe.sources.tables import BatchId, StoredTable, TableSpec

MAY, JUNE = date(2025, 5, 1), date(2025, 6, 1)
SCHEMA = "symbol string, date date, amount bigint"
ROWS = [(symbol, day, 1) for symbol in "ABCDEFGHIJKL" for day in (MAY, JUNE)]


@pytest.fixture
def unwritten(spark, tmp_path):
    spec = TableSpec(
        "amounts",
        StructType.fromDDL(SCHEMA),
        ("symbol", "date"),
        by_symbol=True,
        month_of="date",
    )
    return StoredTable(spark, str(tmp_path), spec, buckets=4)


@pytest.fixture
def table(spark, unwritten):
    unwritten.write(spark.createDataFrame(ROWS, SCHEMA))
    return unwritten


def content(df):
    return sorted(map(tuple, df.collect()))


def test_missing_table_differs_from_empty_table(spark, unwritten):
    with pytest.raises(FileNotFoundError):
        unwritten.read()
    unwritten.write(unwritten.read_or_empty())
    assert unwritten.exists()
    assert content(unwritten.read()) == []


def test_read_symbols_prunes_other_buckets(table):
    df = table.read_symbols(["C"])
    assert content(df) == [("C", MAY, 1), ("C", JUNE, 1)]
    assert len(df.inputFiles()) == 2 < len(table.read().inputFiles())


def test_replace_symbols_writes_only_replacement_rows(spark, table):
    original_files = set(table.read().inputFiles())
    for row in [("C", JUNE, 8), ("D", MAY, 7), ("C", JUNE, 9)]:
        table.replace_symbols(spark.createDataFrame([row], SCHEMA), ["E"])
    expected = sorted(
        [row for row in ROWS if row[0] not in "CDE"] + [("C", JUNE, 9), ("D", MAY, 7)]
    )
    assert content(table.read()) == expected
    assert original_files <= set(table.read().inputFiles())
    assert (
        spark.read.parquet(*set(table.read().inputFiles()) - original_files).count()
        == 3
    )
    table.upsert(table.read_symbols(["C", "D"]))
    table.compact()
    assert content(table.read()) == expected


def test_replace_symbols_rewrites_buckets_above_symbol_limit(spark, table, monkeypatch):
    monkeypatch.setattr(tables, "MOST_HIDDEN", 0)
    other_bucket_files = set(table.read().inputFiles()) - set(
        table.read_symbols(["C"]).inputFiles()
    )
    table.replace_symbols(spark.createDataFrame([("C", JUNE, 9)], SCHEMA))
    assert content(table.read()) == sorted(
        [row for row in ROWS if row[0] != "C"] + [("C", JUNE, 9)]
    )
    assert other_bucket_files <= set(table.read().inputFiles())


def test_append_compacts_partition_at_directory_limit(spark, table, monkeypatch):
    monkeypatch.setattr(tables, "MOST_FOLDERS", 2)
    for i in range(4):
        table.append(spark.createDataFrame([("C", JUNE, i)], SCHEMA))
    assert (table.read().count(), len(table.read_symbols(["C"]).inputFiles())) == (
        len(ROWS) + 4,
        2,
    )


def test_upsert_rewrites_one_partition_and_preserves_earlier_snapshots(spark, table):
    snapshot_df = table.read()
    for _ in range(2):
        table.upsert(spark.createDataFrame([("C", JUNE, 9)], SCHEMA))
    assert content(table.read()) == [
        ("C", JUNE, 9) if row == ("C", JUNE, 1) else row for row in ROWS
    ]
    assert len(set(table.read().inputFiles()) - set(snapshot_df.inputFiles())) == 1
    assert content(snapshot_df) == content(table.read(version=1)) == ROWS
    assert len(table.unused_folders()) == 1


def test_merge_is_idempotent_for_replayed_batches(spark, table):
    for batch_id in (
        BatchId("feed", 0),
        BatchId("feed", 1),
        BatchId("feed", 1),
        BatchId("feed", 0),
        BatchId("backfill"),
    ):
        table.merge(
            spark.createDataFrame([("C", JUNE, 10)], SCHEMA), merge_totals, batch_id
        )
    assert content(table.read_symbols(["C"])) == [("C", MAY, 1), ("C", JUNE, 31)]


def test_compaction_merges_appended_files_and_preserves_batch_ids(spark, table):
    for i in range(5):
        table.append(
            spark.createDataFrame([("C", JUNE, i)], SCHEMA), BatchId("feed", i)
        )
    rows_before = content(table.read())
    table.compact()
    table.append(table.read(), BatchId("feed", 4))
    assert (content(table.read()), table.version()) == (rows_before, 7)
    assert len(table.read_symbols(["C"]).inputFiles()) == 2


def test_failed_write_leaves_table_unchanged(table):
    failing_df = table.read().withColumn(
        "amount", when(col("symbol") == "L", raise_error("stop")).otherwise(2)
    )
    with pytest.raises(PySparkException):
        table.write(failing_df)
    assert content(table.read()) == ROWS


def test_uncommitted_files_are_ignored(table, monkeypatch):
    def interrupt_commit(*_, **__):
        raise InterruptedError

    monkeypatch.setattr(CommitLog, "add", interrupt_commit)
    with pytest.raises(InterruptedError):
        table.append(table.read())
    assert content(table.read()) == ROWS
    assert [
        any(Path(directory).rglob("*.parquet")) for directory in table.unused_folders()
    ] == [True]


def test_conflicting_commit_is_rejected(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path))
    commit_log.add({"writer": "first"}, after=0)
    with pytest.raises(FileExistsError):
        commit_log.add({"writer": "second"}, after=0)
    assert commit_log.latest() == {"writer": "first"}
