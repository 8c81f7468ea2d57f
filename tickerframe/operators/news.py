"""Build each stock's news from vendor API responses and stored articles."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    explode,
    expr,
    lit,
    posexplode,
    sequence,
    struct,
    when,
)

from tickerframe.functions.dates import epoch_to_date
from tickerframe.functions.responses import HTTP_OK, outcome, parse_response_items
from tickerframe.functions.signals import text_or_empty
from tickerframe.operators.selection import Selection
from tickerframe.settings import DEFAULTS, Settings

STORED, FETCHED = "stored", "fetched"

# Epoch seconds of 2100-01-01; later publication timestamps are treated as invalid.
MAX_EPOCH_SECONDS = 4_102_444_800


def _text_columns() -> list[Column]:
    return [text_or_empty(name).alias(name) for name in ("headline", "summary")]


def flatten_responses(
    responses: DataFrame,
    date_time_zones: Mapping[str, str] | None = None,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Explode usable responses into one row per article with a valid timestamp; ``item_no`` is its array index.

    ``date_time_zones`` maps each output date column to its time zone and defaults to ``date`` in UTC.
    ``extra_columns`` lists additional response columns to pass through.
    """
    date_time_zones = date_time_zones or {"date": "UTC"}
    date_columns = [
        epoch_to_date(col("datetime"), zone).alias(name)
        for name, zone in date_time_zones.items()
    ]
    return (
        responses.filter(col("status") == HTTP_OK)
        .select(
            "response_id",
            "symbol",
            *extra_columns,
            posexplode(parse_response_items()).alias("item_no", "item"),
        )
        .select("response_id", "item_no", "symbol", *extra_columns, "item.*")
        .filter(col("datetime").between(0, MAX_EPOCH_SECONDS))
        .select(
            "response_id",
            "item_no",
            "symbol",
            *date_columns,
            *_text_columns(),
            *extra_columns,
        )
    )


def with_outcome(responses: DataFrame) -> DataFrame:
    """Add ``outcome`` and ``item_count`` to each response; ``item_count`` is null for unusable responses."""
    with_item_count = responses.withColumn(
        "item_count", array_size(parse_response_items())
    )
    return with_item_count.withColumn("outcome", outcome(col("item_count")))


def unusable_responses(responses: DataFrame) -> DataFrame:
    """Return the raw responses that failed or cannot be parsed, with their ``outcome``."""
    return responses.filter(parse_response_items().isNull()).withColumn(
        "outcome", outcome(lit(None))
    )


def fetch_health(responses: DataFrame) -> DataFrame:
    """Count responses and items by fetch date and outcome. Also supports streaming DataFrames."""
    return (
        with_outcome(responses)
        .groupBy(col("fetched_at").cast("date").alias("fetch_date"), "outcome")
        .agg(
            count("*").alias("response_count"),
            F.sum(coalesce("item_count", lit(0))).alias("item_count"),
        )
    )


def union_article_sources(
    articles: DataFrame, responses: DataFrame, time_zone: str = DEFAULTS.time_zone
) -> DataFrame:
    """Union stored and fetched articles, keeping duplicates, with ``origin``, ``fetched_at`` and any ``response_id``."""
    stored = articles.select(
        "symbol", "date", *_text_columns(), lit(STORED).alias("origin"), "fetched_at"
    )
    fetched = flatten_responses(
        responses, {"date": time_zone}, ["fetched_at"]
    ).withColumn("origin", lit(FETCHED))
    return stored.unionByName(fetched, allowMissingColumns=True)


def resolve_news_origins(articles: DataFrame) -> DataFrame:
    """Return each symbol's preferred ``origin`` (stored over fetched) and that origin's earliest ``fetched_at``."""
    preferred_origin = F.min(
        struct(col("origin") != STORED, "fetched_at", "origin")
    ).alias("first")
    by_origin = articles.groupBy("symbol", "origin").agg(
        F.min("fetched_at").alias("fetched_at")
    )
    return (
        by_origin.groupBy("symbol")
        .agg(preferred_origin)
        .select("symbol", "first.origin", "first.fetched_at")
    )


def select_news_by_origin(
    stocks: Selection,
    articles: DataFrame,
    responses: DataFrame,
    time_zone: str = DEFAULTS.time_zone,
) -> DataFrame:
    """Return each stock's stored articles, falling back to its fetched articles if it has none.

    Responses are filtered by symbol first, so response bodies are never parsed for stocks with stored news.
    """
    return union_article_sources(
        stocks.pick(articles), stocks.absent_from(articles).pick(responses), time_zone
    )


def build_request_slices(
    stocks: DataFrame, settings: Settings = DEFAULTS, days: int = 7
) -> DataFrame:
    """Split the date range into requests per stock. Adjacent slices overlap by a day; the last is not clipped."""
    start_dates = sequence(
        lit(settings.start),
        date_sub(lit(settings.end), 1),
        expr(f"INTERVAL {days} DAYS"),
    )
    slices = stocks.select("symbol", explode(start_dates).alias("from_date"))
    return slices.withColumn("to_date", date_add("from_date", days))


def compute_request_status(
    slices: DataFrame, articles: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return each planned request's attempt count and state: cached, answered, failed or missing."""
    request_key = ["symbol", "from_date", "to_date"]
    attempts = responses.groupBy(*request_key).agg(
        count("*").alias("attempts"),
        bool_or(parse_response_items().isNotNull()).alias("answered"),
    )
    cached_symbols = (
        articles.select("symbol").distinct().withColumn("cached", lit(True))
    )
    state = (
        when(col("cached"), "cached")
        .when(col("answered"), "answered")
        .when(col("attempts") > 0, "failed")
        .otherwise("missing")
    )
    return (
        slices.join(cached_symbols, "symbol", "left")
        .join(attempts, request_key, "left")
        .select(
            *request_key,
            coalesce("attempts", lit(0)).alias("attempts"),
            state.alias("state"),
        )
    )
