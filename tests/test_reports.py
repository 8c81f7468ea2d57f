"""Tests for approximate reports and for edge cases that the landing tables do not cover."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from tickerframe.functions import series
from tickerframe.operators import distributions
from tickerframe.queries import news


def make_returns_df(spark, *returns):
    rows = [("A", date(2025, 6, day + 1), value) for day, value in enumerate(returns)]
    return spark.createDataFrame(rows, "symbol string, date date, daily_return double")


def test_approx_news_reach_is_within_five_percent(spark, sample_dir):
    articles = pd.read_parquet(f"{sample_dir}/news_articles.parquet")
    groups = {
        "all": articles,
        **dict(list(articles.groupby(articles.date.astype(str).str[:7]))),
    }
    rows = news.approx_news_reach(spark, sample_dir).collect()
    assert sorted(row.news_month for row in rows) == sorted(groups)
    for row in rows:
        group = groups[row.news_month]
        assert row.row_count == len(group)
        assert row.symbol_estimate == pytest.approx(group.symbol.nunique(), rel=0.05)
        assert row.article_estimate == pytest.approx(
            group.article_id.nunique(), rel=0.05
        )


def test_cumulative_return_does_not_recover_from_total_loss(spark):
    returns_df = make_returns_df(spark, 0.1, None, -1.0, 0.2)
    cumulative_df = returns_df.select(
        "date", series.cumulative_return("daily_return").alias("total")
    ).orderBy("date")
    assert [row.total for row in cumulative_df.collect()] == pytest.approx(
        [0.1, 0.1, -1, -1]
    )
    assert distributions.compute_risk_summary(returns_df).first().max_drawdown == 1


def test_constant_returns_have_single_bin_and_null_sharpe_ratio(spark):
    returns_df = make_returns_df(spark, None, 0.01, 0.01, 0.01)
    assert [
        tuple(row)
        for row in distributions.compute_return_histogram(returns_df).collect()
    ] == [("A", 1, 0.01, 0.01, 3)]
    risk = distributions.compute_risk_summary(returns_df).first()
    assert (
        risk.volatility,
        risk.sharpe_ratio,
        risk.excess_kurtosis,
        risk.max_drawdown,
    ) == (0, None, None, 0)
