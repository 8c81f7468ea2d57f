"""Determine the lookback an incremental update needs to recompute a series from its first changed date."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, date_sub, trunc, when

from tickerframe.functions import series
from tickerframe.operators.frames import union_by_name
from tickerframe.session import checkpoint


def get_first_change_dates(*change_dfs: DataFrame) -> DataFrame:
    """Return each ``symbol`` with ``changed_from``, its earliest ``date`` across the inputs."""
    changed_dates = union_by_name(df.select("symbol", "date") for df in change_dfs)
    return (
        changed_dates.groupBy("symbol")
        .agg(F.min("date").alias("changed_from"))
        .dropna()
    )


def with_lookback_start(
    changes: DataFrame,
    read_bars: Callable[[DataFrame], DataFrame],
    lookback_rows: int,
    start: date,
) -> DataFrame:
    """Add ``read_from``: a date giving each symbol ``lookback_rows`` returns before its first change, or else ``start``.

    The initial estimate assumes regular trading and is truncated to the month. ``read_bars`` takes these estimates and
    returns the bars from then on, with ``counts`` set where a bar's return counts towards the lookback. Only symbols
    with too few returns (newly listed, thinly traded or long without a close) fall back to reading their full history.
    """
    estimated_start = trunc(
        date_sub("changed_from", lookback_rows * 3 // 2 + 10), "month"
    )
    estimates_df = checkpoint(changes.withColumn("read_from", estimated_start))
    partial_reads_df = estimates_df.filter(col("read_from") > start)
    if partial_reads_df.isEmpty():
        return estimates_df
    has_prior_close = (
        count("close").over(
            series.symbol_date_window().rowsBetween(Window.unboundedPreceding, -1)
        )
        > 0
    )
    is_before_change = col("date") < col("changed_from")
    lacks_history = bool_or(~is_before_change) & (
        count_if(is_before_change & col("has_base")) < lookback_rows
    )
    eligible_bars = (
        read_bars(partial_reads_df)
        .withColumn("has_base", has_prior_close)
        .filter("counts")
        .join(partial_reads_df, "symbol")
    )
    flagged_df = estimates_df.join(
        eligible_bars.groupBy("symbol").agg(lacks_history.alias("is_short")),
        "symbol",
        "left",
    )
    read_from = when(col("is_short"), start).otherwise(col("read_from"))
    return checkpoint(flagged_df.withColumn("read_from", read_from).drop("is_short"))


def filter_from_first_change(df: DataFrame, changes: DataFrame) -> DataFrame:
    """Keep rows from each symbol's first change on. Returns, windows and lags only look back, so earlier rows are unchanged."""
    joined_df = df.join(changes.select("symbol", "changed_from"), "symbol")
    return joined_df.filter("date >= changed_from").drop("changed_from")
