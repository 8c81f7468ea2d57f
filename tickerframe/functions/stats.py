"""Statistical column expressions shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    covar_pop,
    exp,
    lit,
    rint,
    stddev_pop,
    try_divide,
    when,
)

# Values within this tolerance are treated as equal, so floating-point error does not affect comparisons.
FLOAT_TOLERANCE = 1e-9
# A variable whose range (max - min) is within this tolerance is treated as constant.
CONSTANT_RANGE_TOLERANCE = 1e-12


def round_for_comparison(value: Column | str) -> Column:
    """Round to nine decimal places so that rankings and thresholds do not depend on summation order."""
    # The built-in round converts every double to a decimal, which is many times slower.
    return rint((col(value) if isinstance(value, str) else value) * 1e9) / 1e9


def fraction_where(condition: Column) -> Column:
    """Aggregate function: return the fraction of rows that satisfy the condition."""
    return avg(condition.cast("int"))


def is_non_constant(value: Column | str, spread: float = 0.0) -> Column:
    """Aggregate function: return whether the range of the values exceeds ``spread``."""
    return F.max(value) - F.min(value) > spread


def pearson_corr(
    left: Column, right: Column, spread: float = CONSTANT_RANGE_TOLERANCE
) -> Column:
    """Aggregate function: return the Pearson correlation over non-null pairs, or null if either side is constant."""
    paired_left = when(right.isNotNull(), left)
    paired_right = when(left.isNotNull(), right)
    return when(
        is_non_constant(paired_left, spread) & is_non_constant(paired_right, spread),
        try_divide(
            covar_pop(left, right), stddev_pop(paired_left) * stddev_pop(paired_right)
        ),
    )


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-log_odds))
