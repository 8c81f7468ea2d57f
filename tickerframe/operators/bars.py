"""Parse and deduplicate raw price lines into one typed bar per symbol and date, and derive simple views."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    create_map,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    trunc,
    when,
)

from tickerframe.functions import cells, series
from tickerframe.functions.dates import date_to_epoch, format_date
from tickerframe.functions.stats import round_for_comparison
from tickerframe.operators.selection import filter_by_symbols
from tickerframe.schemas import (
    RAW_BAR_COLUMNS,
    BAR_VALUE_COLUMNS,
    PRICE_COLUMNS,
    VERSIONED_BARS,
)
from tickerframe.settings import DEFAULTS, Settings

# Maps each resampling interval to its date truncation unit.
INTERVALS = {"1wk": "week", "1mo": "month"}


def filter_half_open_range(df: DataFrame, start: date, end: date) -> DataFrame:
    """Return rows dated from ``start`` (inclusive) to ``end`` (exclusive)."""
    return df.filter(f"date >= DATE'{start}' AND date < DATE'{end}'")


def filter_closed_range(df: DataFrame, start: date, end: date) -> DataFrame:
    """Return rows dated from ``start`` to ``end``, both inclusive."""
    return df.filter(f"date BETWEEN DATE'{start}' AND DATE'{end}'")


def _first_invalid_column() -> Column:
    """Return the name of the first column that fails to parse, or null if the line is valid."""
    invalid_column = when(cells.parse_date("date").isNull(), "date")
    for name in PRICE_COLUMNS:
        invalid_column = invalid_column.when(~cells.is_valid_price(name), name)
    return invalid_column.when(~cells.is_valid_volume("volume"), "volume")


def cast_bars(raw_df: DataFrame) -> DataFrame:
    """Drop invalid lines and cast the rest to typed columns. Ticker rows have no date, so they are dropped too."""
    typed_columns = {name: cells.parse_price(name) for name in PRICE_COLUMNS}
    typed_columns.update(
        date=cells.parse_date("date"), volume=cells.parse_volume("volume")
    )
    return raw_df.filter(_first_invalid_column().isNull()).withColumns(typed_columns)


def rejected_lines(raw_df: DataFrame) -> DataFrame:
    """Return invalid lines, once per ``source_table`` and line, with the first invalid column and its value."""
    raw_values = create_map(
        *(part for name in RAW_BAR_COLUMNS for part in (lit(name), col(name)))
    )
    return (
        raw_df.filter(~cells.is_ticker_row("date"))
        .withColumn("bad_column", _first_invalid_column())
        .filter(col("bad_column").isNotNull())
        .distinct()
        .withColumn("bad_value", raw_values[col("bad_column")])
    )


def accepted_lines(raw_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the valid lines in the date range as typed bars, without deduplicating them."""
    # Valid dates sort lexicographically, so compare them as strings to avoid parsing them again.
    in_range_df = raw_df.filter(
        f"trim(date) >= '{settings.start}' AND trim(date) < '{settings.end}'"
    )
    return cast_bars(in_range_df).selectExpr(*VERSIONED_BARS.names)


def deduplicate_bars(versions: DataFrame) -> DataFrame:
    """Keep the most recently fetched bar per symbol and date, breaking ties by the highest ``line_id``.

    Spark also applies the rank limit before the shuffle, so a heavily duplicated key shuffles one row per task.
    """
    latest_first = Window.partitionBy("symbol", "date").orderBy(
        desc("fetched_at"), desc("line_id")
    )
    return (
        versions.withColumn("age", row_number().over(latest_first))
        .filter("age = 1")
        .drop("age")
    )


def combine_stock_and_fund_bars(
    stock_lines: DataFrame, fund_lines: DataFrame, tickers: DataFrame
) -> DataFrame:
    """Combine accepted lines into deduplicated bars for all funds and the stocks listed in ``tickers``.

    The ticker list grows with the data, so it is joined only after deduplication. The few unlisted stocks
    that share a symbol with a fund are removed beforehand, so that they cannot overwrite the fund's bars.
    """
    fund_symbols = fund_lines.select("symbol").distinct()
    eligible_stock_lines = stock_lines.join(
        fund_symbols.join(tickers, "symbol", "left_anti"), "symbol", "left_anti"
    )
    return filter_by_symbols(
        deduplicate_bars(eligible_stock_lines.unionByName(fund_lines)),
        tickers.select("symbol").union(fund_symbols),
    )


def with_returns(bars: DataFrame) -> DataFrame:
    """Add ``daily_return``, computed over each symbol's own trading days."""
    return bars.withColumn("daily_return", series.daily_return("close"))


def with_bar_number(bars: DataFrame) -> DataFrame:
    """Add ``bar_no``, the 1-based row number within each symbol's series."""
    return bars.withColumn("bar_no", series.series_row_number())


def get_earliest_bars(bars: DataFrame, count: int = 5) -> DataFrame:
    """Return the first ``count`` bars for each symbol."""
    return (
        with_bar_number(bars)
        .filter(col("bar_no") <= count)
        .select("symbol", "bar_no", "date", *BAR_VALUE_COLUMNS)
    )


def get_close_series(bars: DataFrame, start: date, end: date) -> DataFrame:
    """Return closing prices from ``start`` to ``end`` (exclusive), with the date as a string and as epoch seconds."""
    return filter_half_open_range(bars, start, end).select(
        "symbol",
        format_date(col("date")).alias("day_text"),
        date_to_epoch("date").alias("epoch_seconds"),
        "close",
    )


def get_latest_rows(df: DataFrame) -> DataFrame:
    """Return the latest row for each symbol."""
    return (
        df.withColumn("next_date", series.next_date())
        .filter("next_date IS NULL")
        .drop("next_date")
    )


def with_anomaly_reasons(bars: DataFrame, jump_threshold: float = 0.5) -> DataFrame:
    """Add ``daily_return`` and ``reasons``, which flags impossible values and moves larger than ``jump_threshold``."""
    anomaly_checks = {
        "price_not_positive": least(*PRICE_COLUMNS) <= 0,
        "outside_range": (greatest(*PRICE_COLUMNS) > col("high"))
        | (least(*PRICE_COLUMNS) < col("low")),
        "negative_volume": col("volume") < 0,
        "jump": round_for_comparison(F.abs("daily_return")) > jump_threshold,
    }
    reasons = array_compact(
        array(*(when(condition, name) for name, condition in anomaly_checks.items()))
    )
    return with_returns(bars).withColumn("reasons", reasons)


def find_suspect_bars(bars: DataFrame, jump_threshold: float = 0.5) -> DataFrame:
    """Return one row for each ``problem`` flagged by ``with_anomaly_reasons``."""
    return with_anomaly_reasons(bars, jump_threshold).select(
        "symbol", "date", explode("reasons").alias("problem"), *BAR_VALUE_COLUMNS
    )


def resample(bars: DataFrame) -> DataFrame:
    """Resample to weekly and monthly bars, ignoring nulls. A volume that overflows bigint is only in ``exact_volume``."""
    periods = [
        struct(
            lit(name).alias("bar_interval"), trunc("date", unit).alias("period_start")
        )
        for name, unit in INTERVALS.items()
    ]

    def date_if_not_null(name: str) -> Column:
        return when(col(name).isNotNull(), col("date"))

    exact_volume = F.sum(col("volume").cast("decimal(19,0)"))
    return (
        bars.select("*", inline(array(*periods)))
        .groupBy("symbol", "bar_interval", "period_start")
        .agg(
            max_by("close", date_if_not_null("close")).alias("close"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            min_by("open", date_if_not_null("open")).alias("open"),
            exact_volume.try_cast("bigint").alias("volume"),
            F.count("*").alias("bar_count"),
            exact_volume.alias("exact_volume"),
        )
    )
