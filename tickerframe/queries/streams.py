"""Queries that run a stream until all available landing data is processed, then return its output table."""

from pyspark.sql import DataFrame, SparkSession

from tickerframe.operators import sentiment
from tickerframe.plans.datasets import Datasets
from tickerframe.schemas import BAR_VALUE_COLUMNS
from tickerframe.sources.warehouse import Warehouse
from tickerframe.streaming import news, prices
from tickerframe.streaming.runner import StreamRunner


def _create_runner(spark: SparkSession, data_dir: str) -> StreamRunner:
    return StreamRunner(Datasets.open(spark, data_dir), Warehouse.fresh(spark))


def stream_ingest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest typed bars for the listed stocks, upserting late-arriving lines and corrections."""
    runner = _create_runner(spark, data_dir)
    prices.ingest_bars(runner).awaitTermination()
    return runner.warehouse.bars.read_or_empty().select(
        "symbol", "date", "line_id", *BAR_VALUE_COLUMNS
    )


def stream_suspect_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag anomalous stock and fund bars with reasons as they arrive, and clear the flags once corrected."""
    runner = _create_runner(spark, data_dir)
    prices.flag_suspect_bars(runner).awaitTermination()
    return prices.read_suspect_bars(runner.warehouse)


def stream_market_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each modelled stock's latest return, market correlation and beta as its bars arrive."""
    runner = _create_runner(spark, data_dir)
    prices.market_stats(runner).awaitTermination()
    return runner.warehouse.market_stats.read_or_empty()


def stream_next_day_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh each stock's next-day forecast as its bars arrive, using the tuned model from the landing table."""
    runner = _create_runner(spark, data_dir)
    prices.refresh_next_day_forecast(runner).awaitTermination()
    return runner.warehouse.latest_forecasts.read_or_empty()


def stream_ingest_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and append articles from vendor responses as they arrive."""
    runner = _create_runner(spark, data_dir)
    news.ingest_news(runner).awaitTermination()
    return runner.warehouse.fetched_news.read_or_empty()


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update daily counts of usable, empty, malformed and failed responses as they arrive."""
    runner = _create_runner(spark, data_dir)
    news.fetch_health(runner).awaitTermination()
    return runner.warehouse.fetch_health.read_or_empty()


def stream_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each stock's daily sentiment incrementally, including late-arriving articles."""
    runner = _create_runner(spark, data_dir)
    news.daily_sentiment(runner).awaitTermination()
    daily_sentiment_df = sentiment.daily_sentiment(
        runner.warehouse.landed_sentiment.read_or_empty()
    )
    return daily_sentiment_df.select(
        "symbol", "date", "article_count", "late_count", "sentiment_score"
    )


def stream_bars_with_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the price and news streams to return closing prices with same-day sentiment."""
    runner = _create_runner(spark, data_dir)
    news.join_bars_with_sentiment(runner).awaitTermination()
    return news.read_bars_with_sentiment(runner.warehouse)
