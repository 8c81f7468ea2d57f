"""Streaming jobs that ingest price lines and update the tables derived from each stock's latest bars."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, trunc
from pyspark.sql.streaming import StreamingQuery

from tickerframe.models import scoring
from tickerframe.models.forest import read_forest
from tickerframe.operators import bars, benchmarks, training_tables
from tickerframe.operators.frames import union_by_name
from tickerframe.operators.look_back import (
    get_first_change_dates,
    filter_from_first_change,
    with_lookback_start,
)
from tickerframe.operators.selection import filter_by_symbols
from tickerframe.plans import stages
from tickerframe.plans.revision import IncrementalDatasets, find_price_changes
from tickerframe.schemas import BAR_VALUE_COLUMNS
from tickerframe.session import checkpoint, run_concurrently
from tickerframe.sources.tables import BatchId
from tickerframe.sources.warehouse import Warehouse
from tickerframe.streaming.runner import StreamRunner


class _StreamingIncrementalDatasets(IncrementalDatasets):
    """Incremental datasets that read streamed stock bars from the warehouse and fund bars from a static table."""

    def bars_since(self, starts: DataFrame) -> DataFrame:
        fund_bars = self.fund_lines.join(starts, "symbol").filter("date >= read_from")
        stored_bars = self.warehouse.bars.read_since(starts)
        return bars.deduplicate_bars(
            stored_bars.unionByName(fund_bars.select(stored_bars.columns))
        )


def _store_bars(
    warehouse: Warehouse, new_bars: DataFrame, lines: DataFrame, batch: BatchId
) -> None:
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.bars.merge(new_bars, bars.deduplicate_bars, batch),
        lambda: warehouse.rejected_lines.append_new(bars.rejected_lines(lines), batch),
    )


def _upsert_stock_lines(runner: StreamRunner, lines: DataFrame, batch: BatchId) -> None:
    new_bars = filter_by_symbols(
        bars.deduplicate_bars(bars.accepted_lines(lines, runner.data.settings)),
        runner.data.tickers,
    )
    _store_bars(
        runner.warehouse,
        new_bars,
        lines.withColumn("source_table", lit("stock_bars")),
        batch,
    )


def _find_batch_changes(
    runner: StreamRunner, lines: DataFrame, batch: BatchId
) -> DataFrame:
    """Return the first changed date of each stock that the batch affects, directly or via its sector fund or market.

    The first batch triggers a full recompute, because modelled funds never appear in the stream.
    """
    datasets = runner.data
    if batch.number == 0:
        return datasets.stocks.withColumn("changed_from", lit(datasets.settings.start))
    return get_first_change_dates(
        find_price_changes(datasets, bars.accepted_lines(lines, datasets.settings))
    )


def ingest_bars(runner: StreamRunner) -> StreamingQuery:
    """Upsert price lines into the bars table, keeping the latest version of each bar regardless of arrival order."""
    return runner.start(
        "ingest_bars", runner.read("stock_bars"), partial(_upsert_stock_lines, runner)
    )


def flag_suspect_bars(
    runner: StreamRunner, jump_threshold: float = 0.5
) -> StreamingQuery:
    """Flag anomalous stock and fund bars before they are stored; see ``read_suspect_bars``.

    A late or corrected bar changes subsequent returns, so each symbol is revalidated from its first changed date.
    A bar whose flags are cleared keeps a row with an empty ``reasons`` array.
    """
    datasets = runner.data
    warehouse = runner.warehouse
    sources = ("stock_bars", "fund_bars")

    def process_batch(lines: DataFrame, batch: BatchId) -> None:
        accepted = (
            bars.accepted_lines(
                lines.filter(col("source_table") == name), datasets.settings
            )
            for name in sources
        )
        new_bars = checkpoint(
            bars.combine_stock_and_fund_bars(*accepted, datasets.tickers)
        )

        def read_merged_bars(starts: DataFrame) -> DataFrame:
            bar_versions = warehouse.bars.read_since(starts).unionByName(new_bars)
            return bars.deduplicate_bars(bar_versions).withColumn("counts", lit(True))

        starts = with_lookback_start(
            get_first_change_dates(new_bars),
            read_merged_bars,
            1,
            datasets.settings.start,
        )
        checked_bars = filter_from_first_change(
            bars.with_anomaly_reasons(read_merged_bars(starts), jump_threshold), starts
        )
        previous_flags = warehouse.bar_doubts.read_since(starts).selectExpr(
            "symbol", "date", "true AS was_flagged"
        )
        flags = checked_bars.join(previous_flags, ["symbol", "date"], "left").filter(
            "size(reasons) > 0 OR was_flagged"
        )
        warehouse.bar_doubts.upsert(flags, batch)
        _store_bars(warehouse, new_bars, lines, batch)

    streams = (
        runner.read(name).withColumn("source_table", lit(name)) for name in sources
    )
    return runner.start("suspect_bars", union_by_name(streams), process_batch)


def read_suspect_bars(warehouse: Warehouse) -> DataFrame:
    """Return one row per currently flagged bar and anomaly ``reason``."""
    reason = explode("reasons").alias("reason")
    return warehouse.bar_doubts.read_or_empty().select(
        "symbol", "date", reason, *BAR_VALUE_COLUMNS, "daily_return"
    )


def market_stats(runner: StreamRunner) -> StreamingQuery:
    """Ingest bars and update each stock's latest return, market correlation and beta.

    Days with both a stock bar and a market bar are counted per month, so only changed months are recounted.
    """
    warehouse = runner.warehouse

    def process_batch(lines: DataFrame, batch: BatchId) -> None:
        _upsert_stock_lines(runner, lines, batch)
        changes = _find_batch_changes(runner, lines, batch).withColumn(
            "changed_from", trunc("changed_from", "month")
        )
        incremental = _StreamingIncrementalDatasets.of(
            runner.data, warehouse, changes, with_sector=False
        )
        stats = benchmarks.join_market(
            bars.with_returns(incremental.stock_bars),
            incremental.market,
            incremental.settings.window,
        )
        stats = checkpoint(incremental.revised(stats))
        by_month = stats.groupBy("symbol", trunc("date", "month").alias("date"))
        warehouse.market_days.upsert(by_month.agg(count("*").alias("row_count")), batch)
        monthly_counts = warehouse.market_days.read_symbols(incremental.stocks)
        total_counts = monthly_counts.groupBy("symbol").agg(
            F.sum("row_count").alias("row_count")
        )
        warehouse.market_stats.upsert(
            bars.get_latest_rows(stats).join(total_counts, "symbol"), batch
        )

    return runner.start("market_stats", runner.read("stock_bars"), process_batch)


def refresh_next_day_forecast(
    runner: StreamRunner, model: str = "tuned"
) -> StreamingQuery:
    """Ingest bars and update each stock's next-day forecast, using ``model`` from the ``model_trees`` landing table.

    News is scored once, as of the start of the stream. Features are recomputed only for the stocks
    a batch affects. Forecasts are recomputed for all stocks, at one row each, because a new stock shifts
    the symbol ids of those that sort after it.
    """
    warehouse = runner.warehouse
    forest = read_forest(runner.data.landing.read("model_trees"), model)
    news_datasets = (
        runner.data.reading(warehouse.news) if warehouse.news.exists() else runner.data
    )
    stages.build_daily_sentiment(news_datasets, warehouse)

    def process_batch(lines: DataFrame, batch: BatchId) -> None:
        _upsert_stock_lines(runner, lines, batch)
        incremental = _StreamingIncrementalDatasets.of(
            runner.data, warehouse, _find_batch_changes(runner, lines, batch)
        )
        warehouse.next_day_features.upsert(
            training_tables.next_day_features(
                incremental.revised(incremental.features)
            ),
            batch,
        )
        warehouse.latest_forecasts.write(
            scoring.forecast(warehouse.next_day_features.read(), forest)
        )

    return runner.start("next_day_forecast", runner.read("stock_bars"), process_batch)
