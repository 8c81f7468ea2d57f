"""Window expressions over each symbol's daily time series.

Input must have one row per symbol and date, so partition size is bounded by the number of dates no matter
how many raw rows or articles were ingested for a symbol. All windows share one shuffle and one sort.
"""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    lag,
    last,
    lead,
    lit,
    product,
    row_number,
    try_divide,
    when,
)


def symbol_date_window() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by date."""
    return Window.partitionBy("symbol").orderBy("date")


def trailing_window(window_size: int) -> WindowSpec:
    """Return a window over a symbol's last ``window_size`` rows, including the current row."""
    return symbol_date_window().rowsBetween(1 - window_size, Window.currentRow)


def expanding_window() -> WindowSpec:
    """Return a window from a symbol's first row through the current row."""
    return symbol_date_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def symbol_window() -> WindowSpec:
    """Return a window over all rows of a symbol."""
    return symbol_date_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def series_row_number() -> Column:
    """Return the 1-based row number within the symbol's series."""
    return row_number().over(symbol_date_window())


def lag_value(col: Column | str, offset: int = 1) -> Column:
    """Return the value ``offset`` rows earlier, regardless of gaps between dates."""
    return lag(col, offset).over(symbol_date_window())


def next_date() -> Column:
    """Return the date of the symbol's next row, or null for its last row."""
    return lead("date").over(symbol_date_window())


def daily_return(close: Column | str) -> Column:
    """Compute the return since the previous row, forward-filling null closes. A previous close of zero gives null."""
    preceding_window = symbol_date_window().rowsBetween(Window.unboundedPreceding, -1)
    last_close = last(close, ignorenulls=True)
    return (
        try_divide(
            last_close.over(expanding_window()), last_close.over(preceding_window)
        )
        - 1
    )


def close_direction(close: Column) -> Column:
    """Return 1 if the close is higher than in the previous row, otherwise 0."""
    return when(close > lag_value(close), 1).otherwise(0)


def moving_average(col: Column | str, window_size: int) -> Column:
    """Compute the mean of the last ``window_size`` rows, or null if there are fewer non-null values than that."""
    window = trailing_window(window_size)
    return when(
        count(col).over(window) == window_size, F.sum(col).over(window) / window_size
    )


def growth_factor(returns: Column | str) -> Column:
    """Aggregate returns into the product of ``1 + return``, treating null returns as 0."""
    return product(1 + coalesce(returns, lit(0.0)))


def cumulative_return(returns: Column | str) -> Column:
    """Compute the compounded return through the current row."""
    return growth_factor(returns).over(expanding_window()) - 1
