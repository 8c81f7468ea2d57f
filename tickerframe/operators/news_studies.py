"""Analyses of news coverage and its relationship to prices.

Articles are always aggregated to one row per symbol and day before being combined with price
data, so a heavily covered stock does not skew joins or window partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    posexplode,
    regr_count,
    sequence,
    sha2,
    struct,
    trunc,
    try_divide,
    unix_date,
    when,
)

from tickerframe.functions import series
from tickerframe.functions.dates import format_month
from tickerframe.functions.stats import (
    FLOAT_TOLERANCE,
    pearson_corr,
    ratio_or_zero,
    round_for_comparison,
    fraction_where,
)
from tickerframe.operators.distributions import flag_outliers
from tickerframe.operators.frames import union_by_name
from tickerframe.operators.sectors import expand_sector_scopes

# HyperLogLog sketches of 2 ** 14 registers have a standard error of 0.8%.
SKETCH_BITS = 14


def _union_trading_days(daily_news: DataFrame, clean_prices: DataFrame) -> DataFrame:
    """Union daily news rows with trading days; ``trading_date`` is null on the news rows."""
    return union_by_name(
        [
            daily_news,
            clean_prices.select("symbol", "date", col("date").alias("trading_date")),
        ]
    )


def compute_news_coverage(
    stocks: DataFrame, clean_prices: DataFrame, news: DataFrame
) -> DataFrame:
    """Count each stock's trading days with news, and the articles that a same-day join would drop."""
    daily_news = news.groupBy("symbol", "date").agg(count("*").alias("articles"))
    first_date, last_date = (
        agg_fn("trading_date").over(series.symbol_window()) for agg_fn in (F.min, F.max)
    )
    is_trading_day = (
        count("trading_date").over(series.symbol_date_window().rangeBetween(0, 0)) > 0
    )
    match_status = (
        when(is_trading_day, "matched")
        .when(col("date").between(first_date, last_date), "between")
        .otherwise("outside")
    )
    counts = (
        _union_trading_days(daily_news, clean_prices)
        .withColumn("place", match_status)
        .groupBy("symbol")
        .agg(
            count("trading_date").alias("trading_days"),
            count(when(col("place") == "matched", col("articles"))).alias(
                "days_with_news"
            ),
            F.sum("articles").alias("article_count"),
            *(
                F.sum(when(col("place") == status, col("articles"))).alias(
                    f"{status}_articles"
                )
                for status in ("matched", "between", "outside")
            ),
        )
    )
    stock_counts = stocks.join(counts, "symbol", "left").fillna(0)
    return stock_counts.withColumn(
        "coverage", try_divide("days_with_news", "trading_days")
    )


def align_sentiment_to_next_session(
    clean_prices: DataFrame, totals: DataFrame
) -> DataFrame:
    """Aggregate news onto the next trading day, so that weekend and holiday articles are not dropped."""
    # The default window frame includes peer rows, so news dated on a trading day maps to that session.
    latest_session = F.max("trading_date").over(series.symbol_date_window())
    sessions = (
        _union_trading_days(totals, clean_prices)
        .withColumn("session", latest_session)
        .dropna(subset="session")
        .groupBy("symbol", col("session").alias("date"))
        .agg(
            F.sum("article_count").alias("articles"),
            F.sum("score_sum").alias("score_sum"),
        )
    )
    return (
        sessions.withColumn("next_date", series.next_date())
        .dropna(subset="next_date")
        .select(
            "symbol",
            col("next_date").alias("date"),
            col("date").alias("previous_date"),
            coalesce("articles", lit(0)).alias("article_count"),
            ratio_or_zero(col("score_sum"), col("articles")).alias("sentiment_score"),
        )
    )


def compute_sentiment_lead_lag(
    with_sentiment: DataFrame, max_lag: int = 5
) -> DataFrame:
    """Correlate each stock's daily return with its sentiment lagged by 0 to ``max_lag`` rows."""
    lagged_scores = array(
        *(series.lag_value("sentiment_score", lag) for lag in range(max_lag + 1))
    )
    return (
        with_sentiment.withColumn("earlier_scores", lagged_scores)
        .select(
            "symbol",
            "daily_return",
            posexplode("earlier_scores").alias("lag_rows", "score"),
        )
        .groupBy("symbol", "lag_rows")
        .agg(
            regr_count("daily_return", "score").alias("pair_count"),
            pearson_corr(col("daily_return"), col("score")).alias("correlation"),
        )
    )


def compute_up_rate_by_sentiment(features: DataFrame, sectors: DataFrame) -> DataFrame:
    """Compute the up rate and mean returns after positive, neutral and negative news, by sector and overall."""
    score = col("sentiment_score_lag1")
    tone = (
        when(score > FLOAT_TOLERANCE, "positive")
        .when(score < -FLOAT_TOLERANCE, "negative")
        .otherwise("neutral")
    )
    return (
        expand_sector_scopes(features, sectors)
        .groupBy("scope", "sector", tone.alias("tone"))
        .agg(
            count("*").alias("row_count"),
            fraction_where(col("daily_return") > 0).alias("up_rate"),
            avg("daily_return").alias("mean_return"),
            avg("excess_return").alias("mean_excess_return"),
        )
    )


def find_outlier_day_news(
    clean_prices: DataFrame, scored_articles: DataFrame
) -> DataFrame:
    """Match each outlier return to the article with the largest absolute score since the previous trading day.

    Each date range includes both ends and is exploded to one row per day, turning a range join into an equi-join.
    """
    sort_key = struct(
        (-F.abs(round_for_comparison("sentiment_score"))).alias("weakness"),
        (-unix_date("date")).alias("age"),
        "scored_text",
        "sentiment_score",
    )
    daily_news = scored_articles.groupBy("symbol", col("date").alias("news_date")).agg(
        count("*").alias("articles"), F.min(sort_key).alias("top")
    )
    return (
        flag_outliers(clean_prices)
        .withColumn("since", coalesce(series.lag_value("date"), "date"))
        .filter("outlier != 0")
        .select(
            "symbol",
            "date",
            "daily_return",
            explode(sequence("since", "date")).alias("news_date"),
        )
        .join(daily_news, ["symbol", "news_date"], "left")
        .groupBy("symbol", "date", "daily_return")
        .agg(
            coalesce(F.sum("articles"), lit(0)).alias("article_count"),
            F.min("top")["scored_text"].alias("top_text"),
            F.min("top")["sentiment_score"].alias("top_score"),
        )
    )


def compute_duplicate_article_effect(scored_articles: DataFrame) -> DataFrame:
    """Return the days with duplicate articles, with the mean score before and after deduplication.

    Fetched articles have no id, so headline and summary form the deduplication key; only their hashes are shuffled.
    """
    return (
        scored_articles.groupBy(
            "symbol", "date", sha2("headline", 256), sha2("summary", 256)
        )
        .agg(count("*").alias("landings"), F.sum("sentiment_score").alias("score_sum"))
        .groupBy("symbol", "date")
        .agg(
            F.sum("landings").alias("landed_count"),
            count("*").alias("distinct_count"),
            (F.sum("score_sum") / F.sum("landings")).alias("landed_score"),
            avg(col("score_sum") / col("landings")).alias("distinct_score"),
        )
        .filter("landed_count > distinct_count")
    )


def estimate_news_reach(articles: DataFrame) -> DataFrame:
    """Count rows and estimate distinct stocks and articles per month, merging the sketches for an overall row."""
    monthly = articles.groupBy(trunc("date", "month").alias("month")).agg(
        count("*").alias("row_count"),
        hll_sketch_agg("symbol", SKETCH_BITS).alias("symbols"),
        hll_sketch_agg("article_id", SKETCH_BITS).alias("articles"),
    )
    overall = monthly.agg(
        coalesce(F.sum("row_count"), lit(0)).alias("row_count"),
        hll_union_agg("symbols").alias("symbols"),
        hll_union_agg("articles").alias("articles"),
    )
    return union_by_name([monthly, overall]).select(
        coalesce(format_month(col("month")), lit("all")).alias("news_month"),
        "row_count",
        hll_sketch_estimate("symbols").alias("symbol_estimate"),
        hll_sketch_estimate("articles").alias("article_estimate"),
    )


def find_most_covered_symbols(articles: DataFrame, min_percent: int = 1) -> DataFrame:
    """Return the stocks with at least ``min_percent`` percent of a month's articles.

    The counts are exact: they are partially aggregated before the shuffle, and the monthly totals reuse that shuffle.
    """
    counts = articles.groupBy(trunc("date", "month").alias("month"), "symbol").count()
    monthly_totals = counts.groupBy("month").agg(F.sum("count").alias("month_rows"))
    # The totals have one row per calendar month, so they are safe to broadcast.
    return (
        counts.join(broadcast(monthly_totals), "month")
        .filter(col("count") * 100 >= col("month_rows") * min_percent)
        .select(
            format_month(col("month")).alias("news_month"),
            "symbol",
            "month_rows",
            col("count").alias("article_estimate"),
        )
    )
