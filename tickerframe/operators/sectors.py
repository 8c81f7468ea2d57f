"""Comparisons across stocks and sectors.

One sector may hold a third of all stocks. To avoid skew, nothing here windows over a sector or collects it in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, explode, expr, lit, when

from tickerframe.functions.series import growth_factor
from tickerframe.functions.stats import round_for_comparison
from tickerframe.operators.benchmarks import lookup_sector
from tickerframe.operators.frames import number_rows
from tickerframe.session import checkpoint


def expand_sector_scopes(df: DataFrame, sectors: DataFrame) -> DataFrame:
    """Emit each row twice for aggregation: with ``scope`` 'sector', and with 'all' and an empty ``sector``."""
    scoped = lookup_sector(df, sectors).withColumn(
        "scope", explode(lit(["sector", "all"]))
    )
    return scoped.withColumn(
        "sector", when(col("scope") == "all", "").otherwise(col("sector"))
    )


def rank_performance(clean_prices: DataFrame, sectors: DataFrame) -> DataFrame:
    """Rank stocks by compounded return in excess of the market, overall and within their sector."""
    totals = clean_prices.groupBy("symbol").agg(
        (growth_factor("daily_return") - 1).alias("total_return"),
        (growth_factor("market_return") - 1).alias("market_total_return"),
        (growth_factor("sector_return") - 1).alias("sector_total_return"),
    )
    totals = lookup_sector(totals, sectors).select(
        "symbol",
        "sector",
        *totals.columns[1:],
        expr("total_return - market_total_return AS excess_total")
    )
    ranked = number_rows(
        checkpoint(totals),
        [round_for_comparison("excess_total").desc(), "symbol"],
        "place",
    ).rows
    # With rows numbered globally in sector order, a stock's sector rank is its offset from the sector's first row.
    numbered_by_sector = number_rows(ranked, ["sector", "place"], "sector_place").rows
    sector_offsets = numbered_by_sector.groupBy("sector").agg(
        F.min("sector_place").alias("sector_start")
    )
    return numbered_by_sector.join(sector_offsets, "sector").selectExpr(
        *totals.columns,
        "place + 1 AS overall_rank",
        "sector_place - sector_start + 1 AS sector_rank"
    )


def compute_sector_daily_summary(
    with_sentiment: DataFrame, sectors: DataFrame
) -> DataFrame:
    """Compute equal-weighted breadth, excess return, beta and news sentiment per sector and day."""
    return (
        lookup_sector(with_sentiment, sectors)
        .groupBy("sector", "date")
        .agg(
            count("*").alias("stock_count"),
            count_if(col("daily_return") > 0).alias("up_count"),
            avg("excess_return_sector").alias("mean_excess_return"),
            avg("beta_30_sector").alias("mean_beta"),
            count("sentiment_score").alias("stocks_with_news"),
            avg("sentiment_score").alias("mean_sentiment"),
        )
    )
