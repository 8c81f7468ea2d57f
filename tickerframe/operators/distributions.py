"""Return distribution statistics: histograms, box plots, risk metrics and quantiles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    kurtosis,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    stddev_samp,
    try_divide,
    when,
)

from tickerframe.functions import series
from tickerframe.functions.stats import round_for_comparison, is_non_constant
from tickerframe.operators.sectors import expand_sector_scopes

IQR_MULTIPLIER = 1.5
DEFAULT_PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def compute_return_histogram(clean_df: DataFrame, num_bins: int = 100) -> DataFrame:
    """Count each stock's returns in equal-width bins between its minimum and maximum return."""
    low, high = col("low"), col("high")
    bin_index = floor(
        round_for_comparison(
            try_divide(num_bins * (col("daily_return") - low), high - low)
        )
    )

    def bin_edge(edge_index: Column) -> Column:
        return low + edge_index * (high - low) / num_bins

    return (
        clean_df.dropna(subset="daily_return")
        .select(
            "symbol",
            "daily_return",
            F.min("daily_return").over(series.symbol_window()).alias("low"),
            F.max("daily_return").over(series.symbol_window()).alias("high"),
        )
        .withColumn(
            "bin_no", least(coalesce(bin_index, lit(0)) + 1, lit(num_bins)).cast("int")
        )
        .withColumns(
            {
                "bin_low": bin_edge(col("bin_no") - 1),
                "bin_high": bin_edge(col("bin_no")),
            }
        )
        .groupBy("symbol", "bin_no", "bin_low", "bin_high")
        .agg(count("*").alias("day_count"))
    )


def flag_outliers(clean_df: DataFrame) -> DataFrame:
    """Add each stock's exact ``quartiles`` and an ``outlier`` flag: -1 below the IQR fences, 1 above, else 0.

    Exact percentiles hold a whole group in memory, which is safe because a stock has one return per day.
    """
    q1 = col("quartiles")[0]
    q3 = col("quartiles")[2]
    fence_offset = IQR_MULTIPLIER * (q3 - q1)
    outlier = (
        when(col("daily_return") < q1 - fence_offset, -1)
        .when(col("daily_return") > q3 + fence_offset, 1)
        .otherwise(0)
    )
    quartiles = F.percentile("daily_return", [0.25, 0.5, 0.75]).over(
        series.symbol_window()
    )
    return clean_df.withColumn("quartiles", quartiles).withColumn("outlier", outlier)


def compute_return_box_stats(clean_df: DataFrame) -> DataFrame:
    """Compute box plot statistics per stock: quartiles, whiskers and the outlier count on each side."""
    inlier_return = when(col("outlier") == 0, col("daily_return"))
    return (
        flag_outliers(clean_df.dropna(subset="daily_return"))
        .groupBy("symbol")
        .agg(
            count("*").alias("day_count"),
            *(
                any_value(col("quartiles")[index]).alias(name)
                for index, name in enumerate(("q1", "median", "q3"))
            ),
            F.min(inlier_return).alias("lower_whisker"),
            F.max(inlier_return).alias("upper_whisker"),
            count_if(col("outlier") < 0).alias("low_outliers"),
            count_if(col("outlier") > 0).alias("high_outliers"),
        )
    )


def compute_risk_summary(clean_df: DataFrame) -> DataFrame:
    """Compute each stock's volatility, daily Sharpe ratio, excess kurtosis and maximum drawdown."""
    returns = col("daily_return")
    return (
        clean_df.withColumn(
            "wealth", series.growth_factor(returns).over(series.expanding_window())
        )
        .withColumn(
            "peak", greatest(F.max("wealth").over(series.expanding_window()), lit(1.0))
        )
        .groupBy("symbol")
        .agg(
            count(returns).alias("day_count"),
            avg(returns).alias("mean_return"),
            stddev_samp(returns).alias("volatility"),
            when(
                is_non_constant(returns), try_divide(avg(returns), stddev_samp(returns))
            ).alias("sharpe_ratio"),
            when(is_non_constant(returns), kurtosis(returns)).alias("excess_kurtosis"),
            F.max(1 - col("wealth") / col("peak")).alias("max_drawdown"),
        )
    )


def compute_return_quantiles(
    clean_df: DataFrame,
    sectors: DataFrame,
    percentiles: Sequence[int] = DEFAULT_PERCENTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute approximate return quantiles per sector and across all stocks, with a rank error of ``1 / accuracy``.

    These groups are unbounded, so each task builds a quantile sketch and only the sketches are merged.
    """
    estimates = percentile_approx(
        "daily_return", [percentile / 100 for percentile in percentiles], accuracy
    )
    exploded_estimates = explode(
        map_from_arrays(lit(list(percentiles)), "estimates")
    ).alias("percent", "estimate")
    return (
        expand_sector_scopes(clean_df.dropna(subset="daily_return"), sectors)
        .groupBy("scope", "sector")
        .agg(count("*").alias("return_count"), estimates.alias("estimates"))
        .select("*", exploded_estimates)
        .select("scope", "sector", "percent", "return_count", "estimate")
    )
