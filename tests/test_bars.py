import math
import random
import re
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.made_up import EDGE_CASE_CELLS, EDGE_CASE_VOLUMES
from tickerframe import Settings
from tickerframe.functions import cells
from tickerframe.operators import bars
from tickerframe.schemas import PRICE_LINES

NOON = datetime(2025, 6, 2, 12)
EVENING = datetime(2025, 6, 2, 20)


def make_price_line(line_id, day, close="1", fetched_at=NOON, volume="1"):
    return (line_id, "A", day, close, "1", "1", "1", volume, fetched_at)


def reference_parse_cell(cell):
    """Parse a cell with exact decimal arithmetic and return (is_valid_price, is_valid_volume, value)."""
    text = (cell or "").strip(" ")
    if text.lower() in ("", "nan"):
        return True, True, None
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII):
        return False, False, None
    value = Decimal(text)
    return (
        math.isfinite(float(text)),
        -(2**63) <= value < 2**63 and value == int(value),
        value,
    )


def test_cell_parsing_matches_decimal_reference(spark):
    # Synthetic inputs: edge cases plus random strings of characters used in numeric literals.
    rng = random.Random(1)
    edge_cases = [
        "1\n",
        "\t1",
        "-9223372036854775808",
        "1." + "0" * 50,
        "1." + "0" * 50 + "1",
        "0e999",
        "1e-999",
        "0x1p3",
    ]
    edge_cases += [
        "9007199254740993.0",
        "1200e-2",
        "0" * 60 + "7",
        "1" + "0" * 60 + "e-58",
        "9" * 400,
        "Infinity",
        "1f",
    ]
    fuzz_cases = [
        "".join(rng.choices("0001259..eE+- ", k=rng.randrange(1, 8)))
        for _ in range(4000)
    ]
    column = "cell"
    texts = EDGE_CASE_CELLS + EDGE_CASE_VOLUMES + edge_cases + fuzz_cases
    parsed_df = spark.createDataFrame(
        [(text,) for text in texts], "cell string"
    ).select(
        column,
        cells.is_valid_price(column),
        cells.is_valid_volume(column),
        cells.parse_price(column),
        cells.parse_volume(column),
    )
    for text, is_price, is_volume, price, volume in parsed_df.collect():
        expected_is_price, expected_is_volume, value = reference_parse_cell(text)
        assert (is_price, is_volume) == (expected_is_price, expected_is_volume), text
        if is_price:
            assert price == (None if value is None else float(value)), text
        if is_volume:
            assert volume == value, text


def test_parse_date_accepts_only_valid_iso_dates(spark):
    texts = ["2024-02-29", " 2024-02-29  "]
    texts += [
        "2025-02-29",
        "2025-8-01",
        "2025-08",
        "0000-01-01",
        "2025-08-01 0",
        "2025-08-01\n",
    ]
    dates_df = spark.createDataFrame([(text,) for text in texts], "cell string").select(
        cells.parse_date("cell")
    )
    assert [row[0] for row in dates_df.collect()] == [date(2024, 2, 29)] * 2 + [
        None
    ] * 6


def test_deduplication_keeps_latest_accepted_line_including_nulls(spark):
    lines = [
        make_price_line(9, "2025-06-02", "10"),
        make_price_line(1, "2025-06-02", "NaN", EVENING),
        make_price_line(2, "2025-06-03", "20"),
        make_price_line(3, "2025-06-03", "21"),
        make_price_line(4, "2025-06-03", "halted", EVENING),
    ]
    latest_df = bars.deduplicate_bars(
        bars.accepted_lines(spark.createDataFrame(lines * 2, PRICE_LINES))
    ).orderBy("date")
    assert [(row.line_id, row.close) for row in latest_df.collect()] == [
        (1, None),
        (3, 21.0),
    ]


def test_date_range_includes_start_and_excludes_end(spark):
    lines_df = spark.createDataFrame(
        [make_price_line(day, f" 2025-06-0{day}") for day in range(1, 6)], PRICE_LINES
    )
    accepted_df = bars.accepted_lines(
        lines_df, Settings(date(2025, 6, 2), date(2025, 6, 4))
    )
    assert sorted(row.date.day for row in accepted_df.collect()) == [2, 3]


def test_rejected_line_reports_first_invalid_column_and_raw_value(spark):
    lines = [
        make_price_line(1, "Ticker", "A"),
        make_price_line(2, "2025-06-02", " -- ", volume="1.5"),
        make_price_line(3, "2025-06-02", volume="1.5"),
    ]
    rejected_df = bars.rejected_lines(
        spark.createDataFrame(lines * 2, PRICE_LINES)
    ).orderBy("line_id")
    assert [(row.bad_column, row.bad_value) for row in rejected_df.collect()] == [
        ("close", " -- "),
        ("volume", "1.5"),
    ]


@pytest.mark.parametrize(
    ("closes", "returns"),
    [
        ([100.0, 110.0, 121.0], [None, 0.1, 0.1]),
        ([100.0, None, 110.0, 0.0, 5.0], [None, 0.0, 0.1, -1.0, None]),
        ([None, None, 4.0, 5.0], [None, None, None, 0.25]),
    ],
)
def test_returns_forward_fill_missing_closes(spark, closes, returns):
    rows = [("A", date(2025, 6, day + 1), close) for day, close in enumerate(closes)]
    returns_df = bars.with_returns(
        spark.createDataFrame(rows[::-1], "symbol string, date date, close double")
    )
    assert [
        row.daily_return for row in returns_df.orderBy("date").collect()
    ] == pytest.approx(returns)


@pytest.mark.parametrize(
    "wrong", [{"end": date(2025, 4, 1)}, {"window": 1}, {"train_share": 1.2}]
)
def test_invalid_settings_are_rejected(wrong):
    with pytest.raises(ValueError):
        Settings(**wrong)
