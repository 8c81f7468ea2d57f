from datetime import date, timedelta

import pytest

from tickerframe.operators import frames, sentiment, splits, training_tables

FRIDAY = date(2025, 6, 6)


def make_symbol_date_grid(spark, symbols, num_days):
    rows = [
        (symbol, FRIDAY + timedelta(day), day % 2)
        for symbol in symbols
        for day in range(num_days)
    ]
    return spark.createDataFrame(rows[::-1], "symbol string, date date, label int")


def test_weekend_news_is_dropped_and_monday_lags_use_friday_values(spark):
    monday = FRIDAY + timedelta(3)
    scored_df = spark.createDataFrame(
        [("A", FRIDAY, score, False) for score in (0.9, -0.3, 0.0)]
        + [("A", FRIDAY + timedelta(1), -1.0, False)],
        "symbol string, date date, sentiment_score double, failed boolean",
    )
    betas = [("A", FRIDAY, None), ("A", monday, 1.5)]
    prices_df = spark.createDataFrame(betas, "symbol string, date date, beta_30 double")
    joined_df = sentiment.join_sentiment(
        prices_df, sentiment.daily_sentiment(sentiment.compute_daily_totals(scored_df))
    )
    (row,) = training_tables.with_lag_features(
        training_tables.filter_dates_and_fill_missing(joined_df)
    ).collect()
    assert row.asDict() == {
        "symbol": "A",
        "date": monday,
        "beta_30": 1.5,
        "sentiment_score": 0,
        "beta_30_lag1": 0,
        "sentiment_score_lag1": pytest.approx(0.2),
    }


def test_lag_on_missing_column_drops_no_rows(spark):
    lagged_df = training_tables.with_lag_features(
        make_symbol_date_grid(spark, "AB", 5), {"label": (2,), "absent": (4,)}
    )
    assert (lagged_df.columns, lagged_df.count()) == (
        ["symbol", "date", "label", "label_lag2"],
        6,
    )


def test_lag_below_one_is_rejected(spark):
    with pytest.raises(ValueError, match="lag below 1"):
        training_tables.with_lag_features(
            make_symbol_date_grid(spark, "A", 2), {"label": (0,)}
        )


def test_symbol_ids_follow_code_point_order(spark):
    symbols = ["", "007", "A", "A-B", "A.B", "a", "É", "Ａ", "\U0001f4c8"]
    ids = training_tables.symbol_ids(
        make_symbol_date_grid(spark, symbols, 2), first_id=10
    )
    assert dict(ids.rows.collect()) == {
        symbol: 10 + i for i, symbol in enumerate(symbols)
    }


def test_row_numbers_are_contiguous_across_range_partitions(spark):
    spark = spark.newSession()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered = frames.number_rows(
        spark.range(5000).selectExpr("id * 7919 % 5000 AS value"), ["value"], "place"
    )
    assert numbered.rows.rdd.getNumPartitions() == 8
    assert (numbered.size, numbered.rows.filter("place != value").count()) == (5000, 0)


def test_time_split_holds_out_last_dates_and_symbol_split_holds_out_last_symbol(spark):
    rows = (
        splits.split_by_both_orderings(
            splits.split_by_time(make_symbol_date_grid(spark, "ABCDE", 10))
        )
        .filter("split = 'test'")
        .collect()
    )
    assert {(row.date - FRIDAY).days for row in rows if row.ordering == "time"} == {
        8,
        9,
    }
    assert [row.symbol for row in rows if row.ordering == "symbol"] == ["E"] * 10


def test_date_spanning_split_boundary_goes_entirely_to_train_set(spark):
    split = splits.split_by_time(make_symbol_date_grid(spark, "ABCDE", 3))
    assert (split.train.count(), split.test.count()) == (15, 0)


def test_fold_and_train_sizes():
    assert splits.compute_fold_starts(20) == [5, 8, 11, 14, 17]
    assert splits.compute_fold_starts(5) == [5] * 5
    assert splits.compute_train_size(100, 0.29) == 29
