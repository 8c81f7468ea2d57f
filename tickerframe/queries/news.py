"""Queries for news ingestion, sentiment scoring and the relationship between news and prices."""

from pyspark.sql import DataFrame, SparkSession

from tickerframe.operators import news, news_studies
from tickerframe.plans import stages
from tickerframe.plans.datasets import Datasets
from tickerframe.schemas import ARTICLES
from tickerframe.session import new_output_path
from tickerframe.settings import Settings
from tickerframe.sources.csv_export import CsvExport
from tickerframe.sources.landing import Landing
from tickerframe.sources.warehouse import Warehouse


def news_request_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each modelled stock's weekly requests and which are pending, so that an interrupted fetch can resume."""
    data = Datasets.open(spark, data_dir)
    slices = news.build_request_slices(data.stocks, data.settings)
    return news.compute_request_status(
        slices, data.landing.read("news_articles"), data.landing.read("news_responses")
    )


def flatten_news_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the vendor's JSON responses into articles with UTC and New York dates."""
    responses = Landing(spark, data_dir).read("news_responses")
    return news.flatten_responses(
        responses, {"date": "UTC", "new_york_date": "America/New_York"}
    )


def ingest_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each modelled stock's stored articles, falling back to the vendor responses if it has none."""
    return stages.ingest_news(Datasets.open(spark, data_dir), Warehouse.fresh(spark))


def news_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored articles as CSV by symbol, and read the export back."""
    export = CsvExport(spark, new_output_path(spark, "news-csv"), ARTICLES)
    export.write_by_symbol(Landing(spark, data_dir).read("news_articles"))
    return export.read()


def score_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's label, confidence and signed score from the word list classifier."""
    return stages.score_articles(Datasets.open(spark, data_dir), Warehouse.fresh(spark))


def score_articles_pretrained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's label, confidence and signed score from the ONNX model, without truncating the text."""
    return stages.score_articles(
        Datasets.open(spark, data_dir).with_text_model(), Warehouse.fresh(spark)
    )


def daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean article score per modelled stock and calendar day."""
    return stages.build_daily_sentiment(
        Datasets.open(spark, data_dir), Warehouse.fresh(spark)
    )


def whole_text_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily mean sentiment without truncating articles to the default text limit."""
    data = Datasets.open(spark, data_dir, Settings(text_limit=None))
    return stages.build_daily_sentiment(data, Warehouse.fresh(spark))


def repeated_article_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate articles, mostly from overlapping weekly requests, shift daily sentiment."""
    data = Datasets.open(spark, data_dir, Settings(text_limit=None))
    return news_studies.compute_duplicate_article_effect(data.score(data.news))


def news_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many of each stock's trading days have news, and how much news the same-day join drops."""
    data = Datasets.open(spark, data_dir)
    return news_studies.compute_news_coverage(data.stocks, data.clean, data.news)


def sentiment_next_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sentiment feature that rolls weekend and holiday news forward to the next trading day."""
    data = Datasets.open(spark, data_dir)
    return news_studies.align_sentiment_to_next_session(
        data.clean, data.sentiment_totals
    )


def sentiment_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each stock's sentiment with its returns on the same day and the next five trading days."""
    return news_studies.compute_sentiment_lead_lag(
        Datasets.open(spark, data_dir).clean_with_sentiment
    )


def up_rate_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often prices rise after positive, neutral and negative news, by sector and overall."""
    data = Datasets.open(spark, data_dir)
    return news_studies.compute_up_rate_by_sentiment(data.features, data.sectors)


def outlier_day_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each stock's outlier returns, with the strongest-sentiment headline since the previous trading day."""
    data = Datasets.open(spark, data_dir)
    return news_studies.find_outlier_day_news(data.clean, data.score(data.news))


def approx_news_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of stocks and articles in the stored news, by month and overall."""
    return news_studies.estimate_news_reach(
        Landing(spark, data_dir).read("news_articles")
    )


def most_covered_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stocks with the most articles each month, which drive the cost of scoring."""
    return news_studies.find_most_covered_symbols(
        Landing(spark, data_dir).read("news_articles")
    )
