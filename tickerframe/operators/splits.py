"""Train/test splits and validation folds, in time order and in symbol order.

In time order no date appears on both sides of a split. Symbol order sorts by symbol and date and splits
by row position, so test dates leak into training; it exists to measure that leakage.
"""

import math
from bisect import bisect_left
from dataclasses import dataclass
from datetime import date
from fractions import Fraction
from itertools import accumulate, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    when,
)

from tickerframe.operators.frames import (
    NumberedRows,
    create_local_dataframe,
    number_rows,
    union_by_name,
)
from tickerframe.settings import DEFAULTS

TRAIN, TEST = "train", "test"
TIME_ORDER, SYMBOL_ORDER = "time", "symbol"
NUM_FOLDS = 5


def compute_train_size(row_count: int, train_share: float) -> int:
    """Return the floor of ``train_share * row_count``, avoiding floating-point rounding error."""
    return math.floor(Fraction(str(train_share)) * row_count)


def compute_fold_starts(row_count: int, num_folds: int = NUM_FOLDS) -> list[int]:
    """Return the first validation position of each expanding-window fold; earlier rows form its training set."""
    fold_size = row_count // (num_folds + 1)
    return [row_count - (num_folds - fold) * fold_size for fold in range(num_folds)]


@dataclass(frozen=True)
class Timeline:
    """Cumulative row counts by date. Its size is bounded by the calendar, so time splits are plain date filters.

    Attributes:
        dates: The distinct dates in ascending order.
        positions: The number of rows before each date, followed by the total row count.
    """

    dates: tuple[date, ...]
    positions: tuple[int, ...]

    @classmethod
    def of(cls, df: DataFrame) -> "Timeline":
        """Build a timeline by counting the rows per date."""
        counts = sorted(df.groupBy("date").count().collect())
        return cls(
            tuple(day for day, _ in counts),
            tuple(accumulate((count for _, count in counts), initial=0)),
        )

    @property
    def size(self) -> int:
        """The total row count."""
        return self.positions[-1]

    def cut(self, position: int) -> date:
        """Return the first date with at least ``position`` rows before it, or ``date.max`` if there is none."""
        index = bisect_left(self.positions, position)
        return self.dates[index] if index < len(self.dates) else date.max

    def before(self, cutoff_date: date) -> "Timeline":
        """Return the timeline of the rows dated before ``cutoff_date``."""
        index = bisect_left(self.dates, cutoff_date)
        return Timeline(self.dates[:index], self.positions[: index + 1])


@dataclass(frozen=True)
class TimeSplit:
    """A dataset with a ``split`` column in which every training date precedes every test date."""

    rows: DataFrame
    timeline: Timeline
    train_share: float
    first_test_date: date

    @property
    def train(self) -> DataFrame:
        """The training rows."""
        return self.rows.filter(is_before_date(self.first_test_date))

    @property
    def test(self) -> DataFrame:
        """The test rows."""
        return self.rows.filter(~is_before_date(self.first_test_date))

    @property
    def train_timeline(self) -> Timeline:
        """The timeline of the training rows."""
        return self.timeline.before(self.first_test_date)


def is_before_date(cutoff_date: date) -> Column:
    """Return a predicate for rows dated before ``cutoff_date``."""
    return expr(f"date < DATE'{cutoff_date}'")


def split_by_time(
    df: DataFrame,
    train_share: float = DEFAULTS.train_share,
    timeline: Timeline | None = None,
) -> TimeSplit:
    """Split at the first date with at least ``train_share`` of the rows before it; compute ``timeline`` if omitted."""
    timeline = timeline or Timeline.of(df)
    cutoff_date = timeline.cut(compute_train_size(timeline.size, train_share))
    split = when(is_before_date(cutoff_date), TRAIN).otherwise(TEST)
    return TimeSplit(df.withColumn("split", split), timeline, train_share, cutoff_date)


def split_in_symbol_order(
    df: DataFrame, train_share: float = DEFAULTS.train_share
) -> NumberedRows:
    """Add ``row_position``, ordered by symbol and date, and a ``split`` that assigns the first rows to training."""
    numbered, row_count = number_rows(df, ["symbol", "date"], "row_position")
    is_train = col("row_position") < compute_train_size(row_count, train_share)
    return NumberedRows(
        numbered.withColumn("split", when(is_train, TRAIN).otherwise(TEST)), row_count
    )


def split_by_both_orderings(time_split: TimeSplit) -> DataFrame:
    """Return each row once per ``ordering``, with its ``split`` under that ordering."""
    symbol_ordered = split_in_symbol_order(
        time_split.rows, time_split.train_share
    ).rows.drop("row_position")
    return _union_orderings(time_split.rows, symbol_ordered)


def _union_orderings(time_ordered: DataFrame, symbol_ordered: DataFrame) -> DataFrame:
    orderings = {TIME_ORDER: time_ordered, SYMBOL_ORDER: symbol_ordered}
    return union_by_name(
        df.select(lit(name).alias("ordering"), "*") for name, df in orderings.items()
    )


def _with_fold(train_df: DataFrame, row_count: int, num_folds: int) -> DataFrame:
    folds_started = sum(
        (col("row_position") >= start).cast("int")
        for start in compute_fold_starts(row_count, num_folds)
    )
    return train_df.select(
        "symbol", "date", "row_position", (folds_started - 1).alias("fold")
    )


def assign_time_series_folds(
    time_split: TimeSplit, num_folds: int = NUM_FOLDS
) -> DataFrame:
    """Assign each training row its validation fold under each ordering, or -1 if it is only used for training."""
    timeline = time_split.train_timeline
    date_positions = zip(timeline.dates, timeline.positions[:-1], strict=True)
    positions_df = create_local_dataframe(
        time_split.rows.sparkSession, date_positions, "date date, row_position bigint"
    )
    symbol_ordered, row_count = split_in_symbol_order(
        time_split.rows, time_split.train_share
    )
    return _union_orderings(
        _with_fold(
            time_split.train.join(broadcast(positions_df), "date"),
            timeline.size,
            num_folds,
        ),
        _with_fold(
            symbol_ordered.filter(col("split") == TRAIN),
            compute_train_size(row_count, time_split.train_share),
            num_folds,
        ),
    )


def summarize_dataset(time_split: TimeSplit) -> DataFrame:
    """Summarize the size, date range and class balance of the train, test and full sets under each ordering."""
    df = split_by_both_orderings(time_split)
    split_and_all = explode(array("split", lit("all")))
    group_key = ["ordering", "split"]
    date_stats = (
        df.groupBy(*group_key, "date")
        .agg(F.count("*").alias("rows"), F.sum("label").alias("ups"))
        .withColumn(
            "shared", F.count("*").over(Window.partitionBy("ordering", "date")) > 1
        )
        .withColumn("split", split_and_all)
        .groupBy(*group_key, "date", "shared")
        .agg(F.sum("rows").alias("rows"), F.sum("ups").alias("ups"))
        .groupBy(*group_key)
        .agg(
            F.sum("rows").alias("row_count"),
            F.count("*").alias("date_count"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            (F.sum("ups") / F.sum("rows")).alias("up_share"),
            count_if("shared").alias("shared_dates"),
        )
    )
    symbol_counts = (
        df.withColumn("split", split_and_all)
        .groupBy(*group_key)
        .agg(count_distinct("symbol").alias("symbol_count"))
    )
    count_columns = ["row_count", "symbol_count", "date_count"]
    all_groups = product((TIME_ORDER, SYMBOL_ORDER), (TRAIN, TEST, "all"))
    return (
        create_local_dataframe(
            df.sparkSession, all_groups, "ordering string, split string"
        )
        .join(date_stats, group_key, "left")
        .join(symbol_counts, group_key, "left")
        .fillna(0, [*count_columns, "shared_dates"])
        .select(
            *group_key,
            *count_columns,
            "first_date",
            "last_date",
            "up_share",
            "shared_dates",
        )
    )
