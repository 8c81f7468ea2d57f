"""Streaming jobs over the vendor responses and articles in the landing folder."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from tickerframe.functions.stats import ratio_or_zero
from tickerframe.operators import bars, news
from tickerframe.operators.frames import union_by_name
from tickerframe.operators.selection import filter_by_symbols
from tickerframe.plans import updates
from tickerframe.schemas import NEWS_ARTICLES
from tickerframe.session import checkpoint
from tickerframe.sources.tables import BatchId
from tickerframe.sources.warehouse import Warehouse
from tickerframe.streaming.runner import StreamRunner


def ingest_news(runner: StreamRunner) -> StreamingQuery:
    """Append the articles of each incoming response, and quarantine unusable responses.

    If an earlier run created the news table, the articles are also written there for downstream stages.
    """
    datasets = runner.data
    warehouse = runner.warehouse

    def process_batch(responses: DataFrame, batch: BatchId) -> None:
        if warehouse.news.exists():
            updates.update_news(
                datasets,
                warehouse,
                warehouse.spark.createDataFrame([], NEWS_ARTICLES),
                responses,
                batch,
            )
        else:
            warehouse.unusable_responses.append_new(
                news.unusable_responses(responses), batch
            )
        warehouse.fetched_news.append(
            news.flatten_responses(responses, {"date": datasets.settings.time_zone}),
            batch,
        )

    return runner.start("ingest_news", runner.read("news_responses"), process_batch)


def fetch_health(runner: StreamRunner) -> StreamingQuery:
    """Count responses by day and outcome. At five rows per day, the state is small enough for the state store."""

    def process_batch(updated_counts: DataFrame, _: BatchId) -> None:
        # A replayed batch must be read again to rebuild the state; upserting the same counts is idempotent.
        runner.warehouse.fetch_health.upsert(updated_counts)

    return runner.start(
        "fetch_health",
        news.fetch_health(runner.read("news_responses")),
        process_batch,
        output_mode="update",
    )


def daily_sentiment(runner: StreamRunner) -> StreamingQuery:
    """Score incoming articles and merge them into the daily totals, however late they arrive."""

    def process_batch(articles: DataFrame, batch: BatchId) -> None:
        updates.merge_news(runner.data, runner.warehouse, articles, batch)

    return runner.start("daily_sentiment", runner.read("news_articles"), process_batch)


def join_bars_with_sentiment(runner: StreamRunner) -> StreamingQuery:
    """Join the price stream with the news stream on symbol and date; see ``read_bars_with_sentiment``.

    Spark's stream-stream outer join requires a watermark and cannot update a row it has already emitted.
    Instead, both streams are aggregated into one stored row per symbol and date, so either side can arrive first.
    """
    datasets = runner.data
    price_lines = bars.accepted_lines(runner.read("stock_bars"), datasets.settings)
    scored_articles = datasets.score(runner.read("news_articles"))
    total_exprs = (
        "1L AS article_count",
        "bigint(failed) AS failed_count",
        "sentiment_score AS score_sum",
    )
    events = union_by_name(
        [
            price_lines.select(
                "symbol", "date", struct("fetched_at", "line_id", "close").alias("bar")
            ),
            scored_articles.selectExpr("symbol", "date", *total_exprs),
        ]
    )

    def aggregate_daily(df: DataFrame) -> DataFrame:
        return df.groupBy("symbol", "date").agg(
            F.max("bar").alias("bar"),
            F.sum("article_count").alias("article_count"),
            F.sum("failed_count").alias("failed_count"),
            F.sum("score_sum").alias("score_sum"),
        )

    def process_batch(batch_df: DataFrame, batch: BatchId) -> None:
        daily_df = checkpoint(
            filter_by_symbols(aggregate_daily(batch_df), datasets.stocks)
        )
        updates.report_unscored(daily_df, runner.warehouse, batch)
        runner.warehouse.bars_and_news.merge(daily_df, aggregate_daily, batch)

    return runner.start("bars_with_sentiment", events, process_batch)


def read_bars_with_sentiment(warehouse: Warehouse) -> DataFrame:
    """Return the close, article count and mean sentiment score for each symbol and date that has a bar."""
    return (
        warehouse.bars_and_news.read_or_empty()
        .dropna(subset="bar")
        .select(
            "symbol",
            "date",
            "bar.close",
            coalesce("article_count", lit(0)).alias("article_count"),
            ratio_or_zero(col("score_sum"), col("article_count")).alias(
                "sentiment_score"
            ),
        )
    )
