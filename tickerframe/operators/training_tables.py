"""Build training tables from prices and sentiment: fill missing values, then add lag features and labels."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickerframe.functions import series
from tickerframe.functions.signals import direction_label
from tickerframe.operators.bars import (
    filter_closed_range,
    filter_half_open_range,
    get_latest_rows,
)
from tickerframe.operators.frames import NumberedRows, broadcast_if_small, number_rows
from tickerframe.operators.selection import filter_by_symbols
from tickerframe.schemas import LAGGED_COLUMNS, PROCESSED, SECTOR_COLUMNS
from tickerframe.settings import DEFAULTS, Settings

Lags = Mapping[str, Sequence[int]]

ONE_DAY_LAGS: Lags = dict.fromkeys(LAGGED_COLUMNS, (1,))
EXTENDED_LAGS: Lags = {
    **dict.fromkeys(SECTOR_COLUMNS, (1,)),
    "daily_return": (1, 2, 3),
    "sentiment_score": (1, 2, 3),
}


def fill_missing(rows: DataFrame) -> DataFrame:
    """Fill missing numeric values with 0, so that warm-up rows and days without news are retained."""
    return rows.fillna(0)


def drop_incomplete(rows: DataFrame) -> DataFrame:
    """Drop rows with any missing value."""
    return rows.dropna(how="any")


def filter_dates_and_fill_missing(
    with_sentiment: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Filter clean prices with sentiment to the configured date range and fill missing numeric values with 0."""
    return fill_missing(
        filter_closed_range(with_sentiment, settings.start, settings.end)
    )


def with_lag_features(filled_df: DataFrame, lags: Lags = ONE_DAY_LAGS) -> DataFrame:
    """Add a column ``X_lagK`` for each column X and lag K, and drop rows without enough history for every lag.

    Requested columns that are missing from ``filled_df`` are skipped.
    """
    lag_specs = [
        (name, lag)
        for name, offsets in lags.items()
        if name in filled_df.columns
        for lag in offsets
    ]
    if any(lag < 1 for _, lag in lag_specs):
        raise ValueError(
            "a lag below 1 would show a model the day that it is to predict"
        )
    lag_columns = {
        f"{name}_lag{lag}": series.lag_value(name, lag) for name, lag in lag_specs
    }
    max_lag = max((lag for _, lag in lag_specs), default=0)
    return (
        filled_df.withColumns({**lag_columns, "row_no": series.series_row_number()})
        .filter(col("row_no") > max_lag)
        .drop("row_no")
    )


def next_day_features(features: DataFrame) -> DataFrame:
    """Build next-day features by using the values of each stock's latest master row as the lag-1 columns."""
    lag_exprs = (f"double({name}) AS {name}_lag1" for name in LAGGED_COLUMNS)
    return get_latest_rows(features).selectExpr(
        "symbol", "date AS as_of_date", *lag_exprs
    )


def build_feature_rows(filled_df: DataFrame) -> DataFrame:
    """Build the master table's rows, without ``symbol_id``."""
    return with_lag_features(filled_df).withColumn(
        "volume_lag1", col("volume_lag1").cast("double")
    )


def build_sentiment_labels(
    with_sentiment: DataFrame, news_symbols: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return closing prices with same-day and previous-day sentiment and a direction label for ``news_symbols``."""
    closes = filter_half_open_range(
        with_sentiment, settings.start, settings.end
    ).select("symbol", "date", "close", "sentiment_score")
    return (
        fill_missing(filter_by_symbols(closes, news_symbols))
        .withColumns(
            {
                "label": series.close_direction(col("close")),
                "sentiment_score_shifted": series.lag_value("sentiment_score"),
            }
        )
        .transform(drop_incomplete)
        .select(*PROCESSED.names)
    )


def symbol_ids(rows: DataFrame, first_id: int = 0) -> NumberedRows:
    """Assign a sequential ``symbol_id`` to each distinct symbol, in code point order."""
    numbered, symbol_count = number_rows(
        rows.select("symbol").distinct(), ["symbol"], "place"
    )
    return NumberedRows(
        numbered.select(
            "symbol", (col("place") + first_id).cast("int").alias("symbol_id")
        ),
        symbol_count,
    )


def encode_symbols(rows: DataFrame, id_lookup: NumberedRows | None = None) -> DataFrame:
    """Add ``symbol_id``. Without ``id_lookup`` this scans ``rows`` twice, so materialize or checkpoint it first."""
    id_lookup = id_lookup or symbol_ids(rows)
    return rows.join(broadcast_if_small(id_lookup.rows, id_lookup.size), "symbol")


def with_label(rows: DataFrame) -> DataFrame:
    """Add ``label``, which is 1 if the row's daily return is positive. An existing ``label`` column is kept."""
    return (
        rows
        if "label" in rows.columns
        else rows.withColumn("label", direction_label(col("daily_return")))
    )
