"""Queries that ingest price bars and compare them with their benchmarks."""

from pyspark.sql import DataFrame, SparkSession

from tickerframe.operators import bars, benchmarks, status
from tickerframe.plans import stages
from tickerframe.plans.datasets import Datasets
from tickerframe.session import new_output_path
from tickerframe.sources import bar_files
from tickerframe.sources.warehouse import Warehouse


def ingest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest one validated, typed bar per symbol and date for the listed stocks and the benchmarks."""
    return stages.ingest_bars(Datasets.open(spark, data_dir), Warehouse.fresh(spark))


def rejected_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine unparseable price lines and return them with the invalid column and value."""
    quarantine_table = Warehouse.fresh(spark).rejected_lines
    quarantine_table.write(Datasets.open(spark, data_dir).rejected_lines)
    return quarantine_table.read().select(
        "source_table", "line_id", "symbol", "bad_column", "bad_value"
    )


def suspect_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bars that pass validation but look anomalous, such as a close of 0 or a high below the low."""
    return bars.find_suspect_bars(Datasets.open(spark, data_dir).bars)


def read_raw_bar_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the landed price lines as one CSV file per symbol and read them back as typed bars."""
    output_dir = new_output_path(spark, "bar-files")
    bar_files.write_bar_files(Datasets.open(spark, data_dir).all_lines, output_dir)
    return bar_files.read_raw_bars(spark, output_dir)


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute close-to-close returns for every stock and benchmark, each on its own trading calendar."""
    returns_df = bars.with_bar_number(
        bars.with_returns(Datasets.open(spark, data_dir).bars)
    )
    return returns_df.select("symbol", "date", "bar_no", "close", "daily_return")


def head_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five bars of each symbol as a preview."""
    return bars.get_earliest_bars(Datasets.open(spark, data_dir).bars)


def resample_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample to weekly and monthly bars. A volume that overflows 64 bits is set to null and reported."""
    return stages.resample_bars(Datasets.open(spark, data_dir), Warehouse.fresh(spark))


def clean_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich modelled stocks' bars with return, excess return, correlation and beta against market and sector."""
    return stages.build_clean(Datasets.open(spark, data_dir), Warehouse.fresh(spark))


def close_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each modelled stock's closing prices, with the date as a string and as epoch seconds."""
    datasets = Datasets.open(spark, data_dir)
    return bars.get_close_series(
        datasets.clean, datasets.settings.start, datasets.settings.end
    )


def rolling_market_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling covariance, market variance, correlation and beta over 20-, 30- and 50-row windows."""
    datasets = Datasets.open(spark, data_dir)
    return benchmarks.compute_rolling_market_stats(datasets.stock_bars, datasets.market)


def calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates missing from a stock or one of its benchmarks, to explain rows dropped during cleaning."""
    datasets = Datasets.open(spark, data_dir)
    return benchmarks.find_calendar_gaps(
        datasets.stock_bars, datasets.sectors, datasets.market, datasets.funds
    )


def best_sector_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the fund that each modelled stock tracks most closely, as a check on the sector mapping."""
    datasets = Datasets.open(spark, data_dir)
    num_salts = (
        64
        if benchmarks.few_fund_names(datasets.sectors, datasets.settings) is None
        else 1
    )
    return benchmarks.find_best_sector_fit(
        datasets.stock_bars, datasets.sectors, datasets.funds, salts=num_salts
    )


def symbol_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each listed stock's prices, sector, benchmarks and news are present and parseable."""
    datasets = Datasets.open(spark, data_dir)
    price_counts_df = status.price_counts(
        datasets.accepted_lines, datasets.sectors, datasets.market, datasets.funds
    )
    return status.symbol_status(
        datasets.tickers,
        datasets.sectors,
        price_counts_df,
        datasets.rejected_lines,
        datasets.news,
    )
