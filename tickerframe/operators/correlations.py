"""Long-format correlation matrices, and feature drift between the training and test splits."""

from collections.abc import Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    regr_count,
    stddev_samp,
    when,
)

from tickerframe.functions.stats import (
    CONSTANT_RANGE_TOLERANCE,
    FLOAT_TOLERANCE,
    pearson_corr,
    fraction_where,
)
from tickerframe.operators.frames import create_local_dataframe
from tickerframe.operators.splits import TRAIN
from tickerframe.schemas import LAG_FEATURES

HEATMAP_FEATURES = (
    "daily_return",
    "market_return",
    "excess_return",
    "volume",
    "corr_30",
    "beta_30",
)


def compute_correlation_matrix(
    df: DataFrame,
    features: Sequence[str] = HEATMAP_FEATURES,
    by: Sequence[str] = ("symbol",),
) -> DataFrame:
    """Compute the Pearson correlation of each feature pair per group, over rows where both are non-null.

    The matrix is symmetric, so the upper triangle is aggregated in one pass and then mirrored.
    """
    upper_triangle = list(combinations_with_replacement(features, 2))
    value_pairs_sql = ", ".join(
        f"struct(double({a}) AS a, double({b}) AS b)" for a, b in upper_triangle
    )
    mirrored_names_sql = ", ".join(
        f"map('{a}', '{a}')" if a == b else f"map('{a}', '{b}', '{b}', '{a}')"
        for a, b in upper_triangle
    )
    return (
        df.selectExpr(*by, f"posexplode(array({value_pairs_sql})) AS (cell, pair)")
        .groupBy(*by, "cell")
        .agg(
            regr_count("pair.a", "pair.b").alias("pair_count"),
            pearson_corr(col("pair.a"), col("pair.b")).alias("correlation"),
        )
        .selectExpr(
            *by,
            f"explode(array({mirrored_names_sql})[cell]) AS (feature_a, feature_b)",
            "pair_count",
            "correlation",
        )
    )


def compute_pooled_correlation(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the correlation matrix over all rows, returning every feature pair even if the input is empty."""
    pairs_df = create_local_dataframe(
        df.sparkSession,
        product(features, repeat=2),
        "feature_a string, feature_b string",
    )
    return pairs_df.join(
        compute_correlation_matrix(df, features, by=()), pairs_df.columns, "left"
    ).select(
        *pairs_df.columns,
        coalesce("pair_count", lit(0)).alias("row_count"),
        "correlation",
    )


def compute_feature_drift(
    matrix_df: DataFrame, features: Sequence[str] = LAG_FEATURES
) -> DataFrame:
    """Compute summary statistics per feature and split, with the mean shift in training standard deviations."""

    def get_train_stat(stat_column: str) -> Column:
        return F.max(when(col("split") == TRAIN, col(stat_column))).over(
            Window.partitionBy("feature")
        )

    mean_shift = (col("mean_value") - get_train_stat("mean_value")) / get_train_stat(
        "std_value"
    )
    return (
        matrix_df.unpivot("split", list(features), "feature", "value")
        .groupBy("split", "feature")
        .agg(
            count("*").alias("row_count"),
            avg("value").alias("mean_value"),
            stddev_samp("value").alias("std_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            fraction_where(F.abs("value") <= FLOAT_TOLERANCE).alias("zero_share"),
        )
        .withColumn(
            "mean_shift",
            when(get_train_stat("std_value") >= CONSTANT_RANGE_TOLERANCE, mean_shift),
        )
    )
