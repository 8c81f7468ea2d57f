"""Rolling covariance, variance, correlation and beta.

Each window is aggregated independently from its own rows. Differencing cumulative sums would be cheaper, but one
extreme return would then destroy the precision of every later window in its series.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

_WINDOW_SPEC_PREFIX = "PARTITION BY symbol ORDER BY date ROWS BETWEEN"

# Scaling by a power of two loses no precision and prevents overflow when extreme returns are squared.
_SCALE = f"{2.0**-450}D"


def with_comovement(
    df: DataFrame, return_col: str, benchmark_col: str, window_sizes: Mapping[str, int]
) -> DataFrame:
    """Add a struct column of per-symbol rolling statistics for each name and row count in ``window_sizes``.

    Its fields are ``window_rows``, ``covariance`` and ``benchmark_variance`` (both sample statistics),
    ``correlation`` and ``beta``. A metric is null unless the window is full and none of its inputs
    are null. A ratio is also null if it would divide by zero variance.
    """
    return (
        df.selectExpr(
            "*", f"{return_col} * {_SCALE} AS _x", f"{benchmark_col} * {_SCALE} AS _y"
        )
        .selectExpr(
            *df.columns,
            *(
                f"{_build_moments_sql(size)} AS {name}"
                for name, size in window_sizes.items()
            ),
        )
        .selectExpr(
            *df.columns,
            *(
                f"{_build_metrics_sql(name, size)} AS {name}"
                for name, size in window_sizes.items()
            ),
        )
    )


def _build_moments_sql(window_size: int) -> str:
    """Build SQL for a struct of sample covariance ``xy`` and variances ``xx`` and ``yy`` (exactly 0 if constant)."""

    def aggregate_if_complete(columns: str, aggregate: str) -> str:
        count_prefix = (
            f"count({columns}) OVER ({_WINDOW_SPEC_PREFIX} UNBOUNDED PRECEDING AND"
        )
        non_null_count = (
            f"{count_prefix} CURRENT ROW) - {count_prefix} {window_size} PRECEDING)"
        )
        return f"if({non_null_count} = {window_size}, {aggregate} OVER ({_WINDOW_SPEC_PREFIX} {window_size - 1} PRECEDING AND CURRENT ROW), NULL)"

    return f"""struct(
        {aggregate_if_complete("_x, _y", "covar_samp(_x, _y)")} AS xy,
        {aggregate_if_complete("_x, _y", "var_samp(_x)")} AS xx,
        {aggregate_if_complete("_y", "var_samp(_y)")} AS yy
    )"""


def _build_metrics_sql(moments_col: str, window_size: int) -> str:
    return f"""struct(
        {window_size} AS window_rows,
        {moments_col}.xy / {_SCALE} / {_SCALE} AS covariance,
        {moments_col}.yy / {_SCALE} / {_SCALE} AS benchmark_variance,
        try_divide({moments_col}.xy, sqrt({moments_col}.xx) * sqrt({moments_col}.yy)) AS correlation,
        try_divide({moments_col}.xy, {moments_col}.yy) AS beta
    )"""
