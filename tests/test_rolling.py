import math
from datetime import date, timedelta
from fractions import Fraction

import numpy as np
import pytest

from tickerframe.operators import benchmarks
from tickerframe.operators.rolling import with_comovement

DAYS = [date(2020, 1, 1) + timedelta(day) for day in range(90)]


def compute_exact_metrics(xs, ys, window_size):
    """Compute covariance, benchmark variance, correlation and beta for one window using rational arithmetic."""

    def sample_covariance(left, right):
        if len(left) < window_size or None in left or None in right:
            return None
        left, right = list(map(Fraction, left)), list(map(Fraction, right))
        return (
            sum(a * b for a, b in zip(left, right, strict=True))
            - sum(left) * sum(right) / window_size
        ) / (window_size - 1)

    covariance = sample_covariance(xs, ys)
    var_x = sample_covariance(xs, xs)
    var_y = sample_covariance(ys, ys)
    correlation = (
        math.copysign(math.sqrt(covariance**2 / (var_x * var_y)), covariance)
        if var_x and var_y
        else None
    )
    beta = covariance / var_y if covariance is not None and var_y else None
    return [
        None if value is None else float(value)
        for value in (covariance, var_y, correlation, beta)
    ]


def make_edge_case_series():
    rng = np.random.default_rng(3)
    stock, market = rng.normal(0, 0.02, (2, len(DAYS))).tolist()

    def with_outlier_close(returns, close):
        """Simulate one outlier close in a series priced around 100, and a doubling of the price much later."""
        return [
            *returns[:5],
            close / 100 - 1,
            100 / close - 1,
            *returns[7:70],
            1.0,
            *returns[71:],
        ]

    return {
        "ordinary": (stock, market),
        **{
            f"a close of {close}": (with_outlier_close(stock, close), market)
            for close in (1e-6, 1e-9, 1e-12, 1e200)
        },
        "a wild market close": (stock, with_outlier_close(market, 1e-9)),
        "holes": (
            [None, *stock[1:39], None, *stock[40:]],
            [*market[:80], None, *market[81:]],
        ),
        "wild early return": ([0.01, -1.0, 1234567.891, *stock[3:]], market),
        "standstill with one tick": (
            [*stock[:20], *[0.0] * 40, 1e-5, *[0.0] * 29],
            market,
        ),
        "constant stock": ([*stock[:20], *[0.01] * 70], market),
        "constant market": (stock, [*market[:20], *[0.005] * 70]),
        "barely varying": ((0.01 + rng.normal(0, 1e-7, len(DAYS))).tolist(), market),
    }


def test_rolling_metrics_match_rational_arithmetic(spark):
    cases = make_edge_case_series()
    windows = {"short": 5, "long": 30}
    rows = [
        (name, *row)
        for name, series_pair in cases.items()
        for row in zip(DAYS, *series_pair, strict=True)
    ]
    pairs_df = spark.createDataFrame(
        rows, "symbol string, date date, x double, y double"
    )
    for row in with_comovement(pairs_df, "x", "y", windows).collect():
        end = DAYS.index(row.date) + 1
        for name, size in windows.items():
            exact_metrics = compute_exact_metrics(
                *(values[max(0, end - size) : end] for values in cases[row.symbol]),
                size,
            )
            assert row[name].window_rows == size
            for actual, exact, abs_tol in zip(
                row[name][1:], exact_metrics, (1e-13, 1e-13, 1e-9, 1e-9), strict=True
            ):
                expected = (
                    None
                    if exact is None
                    else pytest.approx(exact, rel=1e-11, abs=abs_tol)
                )
                assert actual == expected, (row.symbol, end, size)


def compute_rolling_metrics(spark, stock, market, sector):
    """Compute the stock's metrics against both benchmarks. ``sector`` maps dates to returns and may have gaps."""
    returns_df = spark.createDataFrame(
        [("A", "X", day, value) for day, value in zip(DAYS, stock, strict=False)],
        "symbol string, sector string, date date, daily_return double",
    )
    market = spark.createDataFrame(
        list(zip(DAYS, market, strict=False)), "date date, market_return double"
    )
    sector_df = spark.createDataFrame(
        [("X", *item) for item in sector.items()],
        "sector string, date date, sector_return double",
    )
    return (
        benchmarks.join_sector(benchmarks.join_market(returns_df, market), sector_df)
        .orderBy("date")
        .collect()
    )


def test_constant_returns_have_excess_return_but_null_correlation_and_beta(spark):
    rows = compute_rolling_metrics(
        spark, [0.01] * 40, [0.005] * 40, dict.fromkeys(DAYS, 0.004)
    )
    assert len(rows) == 40
    assert (rows[0].excess_return, rows[0].excess_return_sector) == pytest.approx(
        (0.005, 0.006)
    )
    assert {
        (row.corr_30, row.beta_30, row.corr_30_sector, row.beta_30_sector)
        for row in rows
    } == {(None,) * 4}


def test_double_market_returns_give_beta_of_two_after_warm_up(spark):
    market = make_edge_case_series()["ordinary"][1][:39]
    rows = compute_rolling_metrics(
        spark,
        [None, *(2 * value for value in market)],
        [None, *market],
        dict.fromkeys(DAYS, 0.0),
    )
    assert [row.beta_30 for row in rows] == pytest.approx([None] * 30 + [2] * 10)
    assert [row.corr_30 for row in rows] == pytest.approx([None] * 30 + [1] * 10)


def test_missing_sector_date_does_not_affect_market_metrics_on_other_dates(spark):
    stock, market = make_edge_case_series()["ordinary"]
    sector = dict(zip(DAYS, market[::-1], strict=True))
    baseline = compute_rolling_metrics(spark, stock, market, sector)
    del sector[DAYS[34]], baseline[34]
    with_gap = compute_rolling_metrics(spark, stock, market, sector)
    for name in ("date", "corr_30", "beta_30"):
        assert [row[name] for row in with_gap] == [row[name] for row in baseline]
    assert with_gap[40].corr_30_sector != baseline[40].corr_30_sector
