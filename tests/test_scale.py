"""Tests for the query plan properties that determine scalability on a cluster."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import input_file_name, spark_partition_id

from tests.comparison import assert_rows_equal
from tickerframe import session
from tickerframe.operators import benchmarks, frames
from tickerframe.operators.selection import Selection, filter_by_symbols
from tickerframe.plans.datasets import Datasets
from tickerframe.sources.warehouse import Warehouse


@pytest.fixture
def huge(spark, monkeypatch):
    """Return a session that treats the test tables as too large to broadcast or to process a hot key in one task."""
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    low_threshold_session = spark.newSession()
    for name, value in {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.advisoryPartitionSizeInBytes": "100k",
        "adaptive.skewJoin.enabled": "false",
        "shuffle.partitions": "32",
    }.items():
        low_threshold_session.conf.set(f"spark.sql.{name}", value)
    return low_threshold_session


def get_executed_plan(df):
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of each Parquet write, keyed by output path."""

    def record_and_write(
        writer, path, original_write=DataFrameWriter.parquet, **options
    ):
        plans[path] = get_executed_plan(writer._df)
        original_write(writer, path, **options)

    plans = {}
    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans


def count_write_shuffles(table, written_plans):
    return [
        plan.count("Exchange hash")
        for path, plan in written_plans.items()
        if path.startswith(f"{table.path}/")
    ]


def make_skewed_articles(spark):
    return spark.range(0, 90_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 'HOT', string(id % 1000)) AS symbol",
        "DATE'2025-06-02' AS date",
        "md5(string(id)) AS headline",
        "'' AS summary",
        "'stored' AS origin",
        "TIMESTAMP_NTZ'2025-06-02' AS fetched_at",
        "0L AS response_id",
    )


def test_feature_table_windows_share_one_shuffle_and_one_sort(spark, sample_dir):
    final_stage_plan = get_executed_plan(
        Datasets.open(spark, sample_dir).features
    ).split("Exchange hashpartitioning")[0]
    assert (final_stage_plan.count("Window ["), final_stage_plan.count("Sort [")) == (
        4,
        1,
    )


def test_large_price_table_is_shuffled_only_twice(huge, sample_dir, monkeypatch):
    monkeypatch.setattr(benchmarks, "few_fund_names", lambda *_: ["X0", "X1"])
    plan_above_price_scan = get_executed_plan(
        Datasets.open(huge, sample_dir).features
    ).split("FileScan")[0]
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*), \d+\)",
        re.sub(r"#\d+", "", plan_above_price_scan),
    )
    assert shuffle_keys == ["symbol", "symbol, date"]


def test_unused_statistics_are_pruned_and_benchmark_filters_are_pushed_down(
    spark, sample_dir
):
    plan = get_executed_plan(
        Datasets.open(spark, sample_dir).clean.select("symbol", "close")
    )
    assert "var_samp" not in plan
    assert "EqualTo(symbol,MKT)" in plan
    assert "In(symbol, [X" in plan


def test_partial_deduplication_runs_before_any_shuffle(huge, sample_dir):
    plan = get_executed_plan(Datasets.open(huge, sample_dir).stock_bars)
    dedup_to_scan = re.search(
        r"WindowGroupLimit[^\n]*Partial(.*?)FileScan", plan, re.DOTALL
    )
    assert "Exchange" not in dedup_to_scan[1]


def test_join_splits_skewed_symbol_across_partitions(huge):
    articles_df = make_skewed_articles(huge)
    symbols_df = huge.range(500, 1001).selectExpr(
        "if(id = 1000, 'HOT', string(id)) AS symbol"
    )
    selected_pdf = (
        Selection.of(symbols_df)
        .pick(articles_df)
        .withColumn("task", spark_partition_id())
        .toPandas()
    )
    assert_rows_equal(
        selected_pdf.drop(columns="task"), filter_by_symbols(articles_df, symbols_df)
    )
    assert selected_pdf.task.value_counts().max() < 10_000


def test_write_splits_skewed_symbol_across_files(huge, tmp_path):
    table = Warehouse(huge, str(tmp_path)).news
    table.write(make_skewed_articles(huge))
    rows_per_file = [
        row["count"]
        for row in table.read().groupBy(input_file_name()).count().collect()
    ]
    assert sum(rows_per_file) == 90_000
    assert max(rows_per_file) < 10_000


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path
        for path in session.materialize_as_parquet(spark.range(3)).inputFiles()
    )
    assert Warehouse.fresh(spark).root.startswith(checkpoint_dir)


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_dir(cluster_session)
