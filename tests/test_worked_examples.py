"""Tests for chart data and analyses on small synthetic datasets with hand-computed expected results."""

from datetime import date

import pytest

from tests.few_rows import day, collect_sorted, make_series_df
from tickerframe.operators import bars, benchmarks, correlations, news_studies
from tickerframe.operators.frames import create_local_dataframe, union_by_name


def test_correlation_matrix_uses_pairwise_complete_rows(spark):
    clean_df = make_series_df(
        spark,
        daily_return=[1.0, 2.0, 3.0, None],
        market_return=[3.0, 2.0, 1.0, 99.0],
        excess_return=[1.0, 3.0, 2.0, 0.0],
        volume=[5, 5, 5, 6],
        corr_30=[0.0] * 4,
        beta_30=[0.0] * 4,
    )
    matrix = {
        (row[1], row[2]): row.correlation
        for row in correlations.compute_correlation_matrix(clean_df).collect()
    }
    actual = [
        matrix["daily_return", name]
        for name in ("market_return", "excess_return", "volume")
    ]
    assert actual == pytest.approx([-1, 0.5, None])


def test_lead_lag_detects_one_day_sentiment_lead(spark):
    df = make_series_df(
        spark,
        sentiment_score=[1.0, -1.0, 0.0, None],
        daily_return=[0.0, 0.1, -0.1, 0.0],
    )
    actual = collect_sorted(
        news_studies.compute_sentiment_lead_lag(df, 3),
        "lag_rows",
        "pair_count",
        "correlation",
    )
    assert actual == [
        pytest.approx(row)
        for row in [(0, 3, -0.5), (1, 3, 1), (2, 2, -1), (3, 1, None)]
    ]


def test_weekend_news_is_dropped_by_same_day_join_but_aligned_to_next_session(spark):
    clean_df = make_series_df(spark, [3, 4, 7], close=[1.0] * 3)
    totals_df = make_series_df(
        spark, [1, 4, 5], article_count=[1, 1, 2], score_sum=[1.0, 0.5, -2.0]
    )
    sessions_df = news_studies.align_sentiment_to_next_session(clean_df, totals_df)
    assert collect_sorted(sessions_df, "date", "article_count", "sentiment_score") == [
        (day(4), 0, 0),
        (day(7), 3, -0.5),
    ]
    articles_df = make_series_df(spark, [1, 4, 5, 5], headline=["h"] * 4)
    coverage = news_studies.compute_news_coverage(
        clean_df.select("symbol").distinct(), clean_df, articles_df
    ).first()
    assert tuple(coverage) == ("A", 3, 1, 4, 1, 2, 1, 1 / 3)


def test_outlier_is_matched_to_strongest_article_since_previous_trading_day(spark):
    clean_df = make_series_df(
        spark, [0, 1, 2, 3, 4, 7], daily_return=[0.01, -0.01, 0.0, 0.02, -0.02, 0.5]
    )
    texts = ["too early", "mild", "strong", "too late"]
    scored_df = make_series_df(
        spark, [3, 4, 6, 8], scored_text=texts, sentiment_score=[1.0, 0.2, -0.8, 1.0]
    )
    assert news_studies.find_outlier_day_news(clean_df, scored_df).collect() == [
        ("A", day(7), 0.5, 2, "strong", -0.8)
    ]


def test_duplicate_article_biases_mean_sentiment(spark):
    scored_df = make_series_df(
        spark,
        [0, 0, 0, 1],
        headline=list("aaba"),
        summary=[""] * 4,
        sentiment_score=[1.0, 1.0, -0.5, 1.0],
    )
    assert news_studies.compute_duplicate_article_effect(scored_df).collect() == [
        ("A", day(0), 3, 2, 0.5, 0.25)
    ]


@pytest.mark.parametrize("salts", [1, 5])
def test_misclassified_stock_is_matched_to_most_correlated_sector_fund(spark, salts):
    stock_df = make_series_df(spark, close=[100.0, 110.0, 99.0, 99.0])
    returns = {"X": [0.0, -0.1, 0.1, 0.0], "Y": [0.0, 0.2, -0.2, 0.0]}
    funds_df = union_by_name(
        make_series_df(spark, symbol=name, sector_return=values)
        for name, values in returns.items()
    )
    sectors_df = create_local_dataframe(
        spark, [("A", "X")], "symbol string, sector string"
    )
    best_fit_df = benchmarks.find_best_sector_fit(
        stock_df, sectors_df, funds_df.withColumnRenamed("symbol", "sector"), 3, salts
    )
    assert best_fit_df.collect() == [("A", "Y", pytest.approx(1), 3, "X", False)]


def test_bigint_overflow_nulls_volume_but_preserves_exact_volume(spark):
    prices = dict.fromkeys(["close", "high", "low", "open"], [1.0, 2.0, 3.0])
    resampled_df = bars.resample(
        make_series_df(spark, [0, 1, 7], **prices, volume=[2**63 - 1, 2, -5])
    )
    assert collect_sorted(
        resampled_df, "bar_interval", "period_start", "volume", "exact_volume"
    ) == [
        ("1mo", date(2025, 6, 1), 2**63 - 4, 2**63 - 4),
        ("1wk", day(0), None, 2**63 + 1),
        ("1wk", day(7), -5, -5),
    ]
