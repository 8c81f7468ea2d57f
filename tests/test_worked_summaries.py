"""Tests for distributions, rankings and model reports on small synthetic datasets with hand-computed results."""

import math

import pytest

from tests.few_rows import day, collect_sorted, make_series_df
from tickerframe.operators import distributions, news_studies, sectors
from tickerframe.operators.frames import create_local_dataframe, union_by_name


@pytest.fixture
def sector_map(spark):
    return create_local_dataframe(
        spark, [("A", "X"), ("B", "X"), ("C", "Y")], "symbol string, sector string"
    )


def approx_rows(*rows):
    return [pytest.approx(row) for row in rows]


def test_histogram_assigns_edge_value_to_upper_bin_and_max_to_last_bin(spark):
    clean_df = make_series_df(spark, daily_return=[None, 0.0, 0.05, 0.1, 0.35, 0.4])
    bins = collect_sorted(
        distributions.compute_return_histogram(clean_df, 4),
        "bin_no",
        "bin_low",
        "bin_high",
        "day_count",
    )
    assert bins == approx_rows((1, 0, 0.1, 2), (2, 0.1, 0.2, 1), (4, 0.3, 0.4, 2))


def test_return_on_iqr_fence_is_whisker_end_not_outlier(spark):
    clean_df = make_series_df(
        spark, daily_return=[None, -4.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0, 13.0]
    )
    assert distributions.compute_return_box_stats(clean_df).collect() == [
        ("A", 9, 3, 5, 7, 2, 13, 1, 0)
    ]


def test_drawdown_uses_initial_value_as_first_peak(spark):
    risk_df = distributions.compute_risk_summary(
        make_series_df(spark, daily_return=[-0.5, 0.5, -0.5, 0.5])
    )
    assert collect_sorted(risk_df, *risk_df.columns[1:]) == approx_rows(
        (4, 0, math.sqrt(1 / 3), 0, -2, 1 - 0.375)
    )


def test_quantiles_are_computed_per_sector_and_overall(spark, sector_map):
    clean_df = make_series_df(spark, daily_return=[1.0, 2.0, 3.0]).union(
        make_series_df(spark, symbol="C", daily_return=[None, 8.0, 8.0])
    )
    medians_df = distributions.compute_return_quantiles(clean_df, sector_map, [50])
    assert collect_sorted(medians_df, "sector", "return_count", "estimate") == [
        ("", 5, 3),
        ("X", 3, 2),
        ("Y", 2, 8),
    ]


def test_ranks_by_compounded_return_with_symbol_as_tiebreaker(spark, sector_map):
    returns = {"A": [0.5, -0.5], "B": [0.1, 0.1], "C": [0.21, 0.0]}
    benchmarks = {"market_return": [0.1, 0.0], "sector_return": [0.0, 0.0]}
    clean_df = union_by_name(
        make_series_df(spark, symbol=name, daily_return=values, **benchmarks)
        for name, values in returns.items()
    )
    ranking_df = sectors.rank_performance(clean_df, sector_map)
    ranks = collect_sorted(
        ranking_df, "symbol", "excess_total", "overall_rank", "sector_rank"
    )
    assert ranks == approx_rows(
        ("A", -0.35, 3, 2), ("B", 0.11, 1, 1), ("C", 0.11, 2, 1)
    )


def test_sector_sentiment_excludes_stocks_without_news(spark, sector_map):
    df = create_local_dataframe(
        spark,
        [("A", day(0), 0.25, 0.5, 2.0, -0.5), ("B", day(0), 0.0, 0.25, None, None)],
        "symbol string, date date, daily_return double, excess_return_sector double, beta_30_sector double, "
        "sentiment_score double",
    )
    assert sectors.compute_sector_daily_summary(df, sector_map).collect() == [
        ("X", day(0), 2, 1, 0.375, 2, 1, -0.5)
    ]


def test_zero_return_does_not_count_as_up_day(spark, sector_map):
    returns = {"daily_return": [0.2, 0.0, 0.1, -0.3], "excess_return": [0.0] * 4}
    features_df = make_series_df(
        spark, sentiment_score_lag1=[0.9, 0.1, 0.0, -0.2], **returns
    )
    rates_df = news_studies.compute_up_rate_by_sentiment(
        features_df, sector_map
    ).filter("scope = 'all'")
    actual = collect_sorted(rates_df, "tone", "row_count", "up_rate", "mean_return")
    assert actual == approx_rows(
        ("negative", 1, 0, -0.3), ("neutral", 1, 1, 0.1), ("positive", 2, 0.5, 0.1)
    )


def test_coverage_threshold_is_percentage_of_monthly_articles(spark):
    days_by_symbol = {"A": [0, 0, 1], "B": [2, 3], "C": [4, 30]}
    articles_df = union_by_name(
        make_series_df(spark, days, name, headline=["h"] * len(days))
        for name, days in days_by_symbol.items()
    )
    most_covered_df = news_studies.find_most_covered_symbols(
        articles_df, min_percent=50
    )
    assert collect_sorted(most_covered_df, *most_covered_df.columns) == [
        ("2025-06", "A", 6, 3),
        ("2025-07", "C", 1, 1),
    ]
