"""Helpers for building small single-symbol test DataFrames and collecting sorted results."""

from datetime import date, timedelta

from tickerframe.operators.frames import create_local_dataframe

MONDAY = date(2025, 6, 2)
SPARK_TYPES = {float: "double", int: "long", str: "string"}


def day(offset):
    return MONDAY + timedelta(offset)


def make_series_df(spark, days=None, symbol="A", **columns):
    """Build a time series for one symbol, on consecutive dates unless ``days`` gives the day offsets."""
    days = days or range(len(next(iter(columns.values()))))
    column_types = {
        name: SPARK_TYPES[type(values[0] if values[-1] is None else values[-1])]
        for name, values in columns.items()
    }
    schema = ", ".join(
        [
            "symbol string, date date",
            *(f"{name} {data_type}" for name, data_type in column_types.items()),
        ]
    )
    rows = [
        (symbol, day(offset), *row)
        for offset, *row in zip(days, *columns.values(), strict=True)
    ]
    return create_local_dataframe(spark, rows, schema)


def collect_sorted(df, *columns):
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]
