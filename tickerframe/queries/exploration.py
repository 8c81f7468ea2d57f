"""Exploratory queries for price and return charts and cross-sectional stock screens."""

from pyspark.sql import DataFrame, SparkSession

from tickerframe.operators import charts, correlations, distributions, sectors
from tickerframe.plans.datasets import Datasets
from tickerframe.sources.warehouse import Warehouse


def price_chart_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candlesticks, volume, moving averages and compounded returns from the stored clean table."""
    clean_table = Warehouse.fresh(spark).clean
    clean_table.write(Datasets.open(spark, data_dir).clean)
    return charts.price_chart_table(clean_table.read())


def moving_average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a stock's 20-row moving average crosses its 50-row moving average."""
    return charts.moving_average_crossovers(
        charts.price_chart_table(Datasets.open(spark, data_dir).clean)
    )


def decoupling_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each day's rolling market correlation as decoupled, weak or coupled."""
    return charts.decoupling_table(Datasets.open(spark, data_dir).clean)


def decoupling_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which a stock moved against the market, with its performance in each."""
    return charts.decoupling_episodes(Datasets.open(spark, data_dir).clean)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's correlation matrix of returns, volume, rolling correlation and beta."""
    return correlations.compute_correlation_matrix(Datasets.open(spark, data_dir).clean)


def return_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each stock's daily returns with 100 equal-width bins."""
    return distributions.compute_return_histogram(Datasets.open(spark, data_dir).clean)


def return_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each stock's daily returns."""
    return distributions.compute_return_box_stats(Datasets.open(spark, data_dir).clean)


def risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute risk metrics per stock: volatility, tail risk, Sharpe ratio and maximum drawdown."""
    return distributions.compute_risk_summary(Datasets.open(spark, data_dir).clean)


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles and tail quantiles of daily returns, by sector and overall."""
    data = Datasets.open(spark, data_dir)
    return distributions.compute_return_quantiles(data.clean, data.sectors)


def performance_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stocks by compounded return in excess of the market, overall and within each sector."""
    data = Datasets.open(spark, data_dir)
    return sectors.rank_performance(data.clean, data.sectors)


def sector_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize breadth, excess return, beta and news sentiment per sector and trading day."""
    data = Datasets.open(spark, data_dir)
    return sectors.compute_sector_daily_summary(data.clean_with_sentiment, data.sectors)
