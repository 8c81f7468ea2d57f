"""Batch sentiment inference over articles, and daily score aggregates for joining to the price tables."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, count_if, date_diff, lit

from tickerframe.functions import series
from tickerframe.functions.signals import article_text, signed_score, truncate_text
from tickerframe.models.classifiers import Classifier, PredictFn
from tickerframe.operators.frames import union_by_name
from tickerframe.session import materialize_as_parquet
from tickerframe.settings import DEFAULTS

DAY_KEY = ("symbol", "date")
DAY_ORIGIN_KEY = (*DAY_KEY, "origin")

_MAX_TASKS = 100_000


def score_sentiment(
    articles: DataFrame,
    classifier: Classifier,
    text_limit: int | None = DEFAULTS.text_limit,
) -> DataFrame:
    """Add ``scored_text``, ``label``, ``confidence``, ``sentiment_score`` and ``failed`` to each article.

    Articles are scored in their input partitions, without a shuffle, so a heavily covered stock stays spread
    across tasks. Batch input is first materialized and evenly repartitioned only for a slow classifier,
    one that sets ``articles_per_task``. If classification fails, the article scores 0 and has ``failed`` set.
    """
    articles_per_task = getattr(classifier, "articles_per_task", None)
    if articles_per_task and not articles.isStreaming:
        articles = materialize_as_parquet(articles)
        articles = articles.repartition(
            min(articles.count() // articles_per_task + 1, _MAX_TASKS)
        )

    @arrow_udf("label string, confidence double")
    def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        predict = classifier.load()
        for texts in batches:
            yield _classify_batch(predict, texts)

    label = col("verdict.label")
    confidence = col("verdict.confidence")
    return (
        articles.withColumn(
            "scored_text",
            truncate_text(article_text("headline", "summary"), text_limit),
        )
        .withColumn("verdict", classify("scored_text"))
        .withColumns(
            {
                "label": label,
                "confidence": confidence,
                "sentiment_score": signed_score(label, confidence),
                "failed": label.isNull(),
            }
        )
        .drop("verdict")
    )


def _classify_batch(predict: PredictFn, texts: pa.Array) -> pa.Array:
    """Classify a batch. On error, bisect it recursively so that only the failing texts get a null prediction."""
    fields = [pa.field("label", pa.string()), pa.field("confidence", pa.float64())]
    try:
        labels, confidences = (
            pa.array(values, field.type)
            for values, field in zip(predict(texts), fields, strict=True)
        )
    except MemoryError:
        raise
    except Exception:
        if len(texts) <= 1:
            return pa.nulls(len(texts), pa.struct(fields))
        mid = len(texts) // 2
        return pa.concat_arrays(
            [
                _classify_batch(predict, texts[:mid]),
                _classify_batch(predict, texts[mid:]),
            ]
        )
    invalid_mask = pc.invert(pc.is_finite(confidences).fill_null(False))
    return pa.StructArray.from_arrays(
        [labels, confidences], fields=fields, mask=invalid_mask
    )


def compute_daily_totals(
    scored_articles: DataFrame, *extra_aggs: Column, by: Sequence[str] = DAY_KEY
) -> DataFrame:
    """Aggregate article counts, score sums and any ``extra_aggs`` per symbol and day.

    Sums, unlike means, can be updated incrementally as more articles arrive. They are partially
    aggregated before the shuffle, so a hot symbol sends only one row per day and task.
    """
    return scored_articles.groupBy(*by).agg(
        count("*").alias("article_count"),
        count_if("failed").alias("failed_count"),
        F.sum("sentiment_score").alias("score_sum"),
        *extra_aggs,
    )


def compute_totals_with_late_count(scored_articles: DataFrame) -> DataFrame:
    """Compute daily totals with ``late_count``, the number of articles fetched more than a day after their date."""
    delay_days = date_diff(col("fetched_at").cast("date"), "date")
    return compute_daily_totals(
        scored_articles, count_if(delay_days > 1).alias("late_count")
    )


def merge_totals(totals: DataFrame, by: Sequence[str] = DAY_KEY) -> DataFrame:
    """Sum the partial totals from multiple batches into one row per ``by`` key."""
    return totals.groupBy(*by).agg(
        *(F.sum(name).alias(name) for name in totals.columns if name not in by)
    )


def find_unscored_days(totals: DataFrame) -> DataFrame:
    """Return the days on which at least one article failed classification."""
    return totals.filter("failed_count > 0").select(
        *DAY_KEY, "article_count", "failed_count"
    )


def daily_sentiment(totals: DataFrame) -> DataFrame:
    """Convert totals to ``sentiment_score``, the mean over a day's articles including neutral (zero) scores."""
    return totals.withColumn(
        "sentiment_score", col("score_sum") / col("article_count")
    ).drop("score_sum")


def join_sentiment(
    df: DataFrame, daily_scores: DataFrame, by_symbol: bool = False
) -> DataFrame:
    """Add each row's same-day ``sentiment_score``, null if it has no news. News on unmatched dates is dropped.

    ``daily_scores`` has one row per symbol and day. With ``by_symbol`` both sides are unioned and shuffled by symbol
    alone, so downstream windows can reuse the partitioning; a join would also shuffle by date.
    """
    scores = daily_scores.select(*DAY_KEY, "sentiment_score")
    if not by_symbol:
        return df.join(scores, list(DAY_KEY), "left")
    same_day_window = series.symbol_date_window().rangeBetween(
        Window.currentRow, Window.currentRow
    )
    combined = union_by_name([df.withColumn("is_row", lit(True)), scores])
    return (
        combined.withColumn(
            "sentiment_score", F.max("sentiment_score").over(same_day_window)
        )
        .filter("is_row")
        .drop("is_row")
    )
