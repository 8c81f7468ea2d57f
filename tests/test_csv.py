from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.made_up import EDGE_CASE_TEXTS
from tickerframe.schemas import ARTICLES, RAW_BAR_COLUMNS, NEWS_ARTICLES, PRICE_LINES
from tickerframe.sources import csv_export
from tickerframe.sources.csv_export import CsvExport

DAY = date(2020, 1, 1)
LINES_SCHEMA = ", ".join(f"{name} string" for name in ("symbol", *RAW_BAR_COLUMNS))
THREE_BARS_CSV = "2020-01-01,100,101,99,100,1000\n2020-01-02,110,111,109,105,1200\n2020-01-03,121,122,120,115,1500\n"


def test_export_round_trips_arbitrary_text(spark, tmp_path):
    # Synthetic strings, each of which would be corrupted by some CSV option.
    texts = [
        *EDGE_CASE_TEXTS,
        "\r",
        "\n",
        " ",
        '"',
        '\\"',
        "\N{BYTE ORDER MARK}mark",
        "nul\0byte",
    ]
    texts += ["null", "headline", "x" * 30_000]
    rows = [
        (symbol, DAY, text, text) for symbol in ("", "007", "a=b/c") for text in texts
    ]
    export = CsvExport(spark, str(tmp_path), ARTICLES)
    export.write_by_symbol(spark.createDataFrame(rows, ARTICLES))
    expected = [
        (symbol, day, headline or "", summary or "")
        for symbol, day, headline, summary in rows
    ]
    assert Counter(map(tuple, export.read().collect())) == Counter(expected)


def test_overwriting_one_symbol_preserves_other_partitions(spark, tmp_path):
    export = CsvExport(spark, str(tmp_path), ARTICLES)
    export.write_by_symbol(
        spark.createDataFrame([(symbol, DAY, "old", "") for symbol in "AAB"], ARTICLES)
    )
    export.write_by_symbol(spark.createDataFrame([("A", DAY, "new", "")], ARTICLES))
    assert sorted((row.symbol, row.headline) for row in export.read().collect()) == [
        ("A", "new"),
        ("B", "old"),
    ]
    assert len(list(tmp_path.glob("*/stock=B/*.csv"))) == 1
    assert len(export.read().inputFiles()) == 2
    export.write_combined(
        spark.createDataFrame([(symbol, DAY, "all", "") for symbol in "AC"], ARTICLES)
    )
    export.write_by_symbol(spark.createDataFrame([("A", DAY, "last", "")], ARTICLES))
    assert sorted((row.symbol, row.headline) for row in export.read().collect()) == [
        ("A", "last"),
        ("C", "all"),
    ]


def test_single_export_is_read_without_listing_symbol_partitions(
    spark, tmp_path, monkeypatch
):
    rows = [(symbol, DAY, "up", "") for symbol in "ABC"]
    export = CsvExport(spark, str(tmp_path), ARTICLES)
    export.write_by_symbol(spark.createDataFrame(rows, ARTICLES))
    monkeypatch.setattr(
        csv_export.Folder,
        "names",
        lambda _: pytest.fail("the folders were listed one by one"),
    )
    assert sorted(map(tuple, export.read().collect())) == rows


def test_read_coalesces_small_files_but_not_large_files(spark, tmp_path, monkeypatch):
    sc = spark.sparkContext
    max_tasks = 2 * sc.defaultParallelism
    rows = [(f"S{i}", DAY, "up", "") for i in range(40 * max_tasks)]
    rows += [("LARGE", DAY, "up", "x" * 2000)]
    monkeypatch.setattr(csv_export, "_SMALL_FILE_BYTES", 1000, raising=False)
    export = CsvExport(spark, str(tmp_path), ARTICLES)
    export.write_by_symbol(spark.createDataFrame(rows, ARTICLES))

    tracker = sc.statusTracker()
    conf_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    previous_job_ids = set(tracker.getJobIdsForGroup())
    original_value = spark.conf.get(conf_key)
    df = export.read()
    (listing_job_id,) = set(tracker.getJobIdsForGroup()) - previous_job_ids
    assert (
        sum(
            tracker.getStageInfo(stage_id).numTasks
            for stage_id in tracker.getJobInfo(listing_job_id).stageIds
        )
        <= max_tasks
    )
    assert spark.conf.get(conf_key) == original_value

    actual = df.withColumn("task", spark_partition_id()).collect()
    assert sorted(row[:-1] for row in actual) == sorted(rows)
    files_per_task = Counter(row.task for row in actual)
    assert len(files_per_task) <= max_tasks + 1
    assert [files_per_task[row.task] for row in actual if row.symbol == "LARGE"] == [1]


def test_symbols_with_glob_or_escape_characters_do_not_collide_across_exports(
    spark, tmp_path
):
    export = CsvExport(spark, str(tmp_path), ARTICLES)
    unchanged_symbols = ["A*", "A%42", "", "É"]
    for symbols, headline in (
        ([*unchanged_symbols, "AB"], "old"),
        (["AB"], "new"),
        ([], "none"),
    ):
        export.write_by_symbol(
            spark.createDataFrame(
                [(symbol, DAY, headline, "") for symbol in symbols], ARTICLES
            )
        )
    actual = sorted((row.symbol, row.headline) for row in export.read().collect())
    assert actual == sorted(
        [("AB", "new"), *((symbol, "old") for symbol in unchanged_symbols)]
    )


def test_single_partition_export_respects_max_rows_per_file(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_export, "ROWS_PER_FILE", 4)
    rows = [("A", DAY, str(i), "two\nlines") for i in range(10)]
    export = CsvExport(spark, str(tmp_path), ARTICLES)
    export.write_combined(spark.createDataFrame(rows, ARTICLES).coalesce(1))
    assert len(export.read().inputFiles()) == 3
    assert sorted(map(tuple, export.read().collect())) == rows
