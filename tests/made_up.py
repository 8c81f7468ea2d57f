"""Landing table generators for tests. All symbols, prices, headlines and malformed cells are synthetic."""

import json
import random
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tickerframe.schemas import BAR_VALUE_COLUMNS, LAG_FEATURES, MODEL_FEATURES
from tickerframe.sources.landing import LANDED_SCHEMAS

# Use every third calendar day so the series include weekends and extend past both ends of the default date range.
DAYS = [date(2025, 3, 26) + timedelta(3 * step) for step in range(127)]

EDGE_CASE_CELLS = [None, "", "  ", "NaN", " nan ", " 7.50 ", "+8", "9.", "1e1"]
EDGE_CASE_CELLS += ["1,204.50", "12.5d", "inf", "1e999", '5"', "٣"]
EDGE_CASE_VOLUMES = [
    "1000.0",
    "12e+02",
    "-300",
    "10.5",
    "0e+02",
    "9223372036854775807",
    "9223372036854775808",
]
EDGE_CASE_DATES = [
    "2025-06-31",
    "2025-08",
    "17/04/2025",
    "2025-5-6",
    "2025-05-06T00:00",
    "ticker",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    "  padded  ",
    'a comma, a "quote" and a back\\slash\\',
    "LF\nCRLF\r\nCR\rtab\t",
    "STRONG Gain, weak_loss; gainful",
    "cafégain 株価 \U0001f4c8 wea\N{KELVIN SIGN}",
    "\U0001f4c8" * 506 + " gains strong",
    "# not a comment",
    '""',
]
EDGE_CASE_BODIES = [
    None,
    "",
    "[]",
    "null",
    '{"datetime": 1750000000}',
    '[{"datetime": 1750000000, "headline": "cut off"}',
    '[{"datetime": 1750000000}] and more',
    '[{"datetime": 1750000000}, null]',
    '[{"datetime": 1750000000}, 3]',
    "[{'datetime': 1750000000}]",
    '[{"datetime": "1750000000"}, {"datetime": 1.75e9}, {}, {"datetime": -1}, {"datetime": 0, "summary": null}]',
    ' [{"datetime": 4102444801}, {"datetime": 4102444800, "headline": "\\u00e9\\ud83d\\udcc8", "id": {"a": [1]}}] ',
]
WORDS = {
    "gain": "positive",
    "strong": "positive",
    "loss": "negative",
    "weak": "negative",
}


def write_landing(
    landing_dir: Path, tables: dict[str, list[dict]], files: int = 1
) -> str:
    """Write the tables to a landing directory as Parquet. Omitted tables are written empty."""
    for name, schema in LANDED_SCHEMAS.items():
        num_parts = files if "fetched_at" in schema.names else 1
        for part in range(num_parts):
            append_landing_file(
                landing_dir, name, tables.get(name, [])[part::num_parts]
            )
    return str(landing_dir)


def append_landing_file(landing_dir: Path, table: str, rows: list[dict]) -> None:
    """Append the rows to a landing table as a new Parquet part file."""
    path = Path(landing_dir, f"{table}.parquet")
    path.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(LANDED_SCHEMAS[table]))
    pq.write_table(arrow_table, path / f"part-{len(list(path.iterdir()))}.parquet")


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build all landing tables, covering every kind of missing, duplicate and invalid data the jobs must handle."""
    rng = random.Random(7)
    sectors = {
        **dict.fromkeys(
            ["AAA", "B.B", "007", "_U", "FLAT", "ONE", "NOBARS", "OFF", "UNLISTED"],
            "X0",
        ),
        **dict.fromkeys(["c-c", "É/50% +", "LATE", "BOTH", "FUND"], "X1"),
        "ORPHAN": "X5",
        "FOLLOWER": "AAA",
    }
    listed_symbols = [
        *(symbol for symbol in sectors if symbol != "UNLISTED"),
        "NOSECTOR",
        "X1",
    ]
    calendars = {symbol: DAYS for symbol in [*sectors, "NOSECTOR"]}
    calendars |= {"ONE": DAYS[9:10], "NOBARS": [], "FUND": [], "LATE": DAYS[70:]}
    # Two funds also have rows in stock_bars; only the rows of the fund listed in tickers should be used.
    calendars |= {"X0": DAYS[::2], "X1": DAYS[::2]}
    funds = ("MKT", "X0", "X1", "BOTH", "FUND")
    line_ids = count()
    tables = {
        "tickers": [
            {"symbol": symbol, "modelled": symbol != "OFF"} for symbol in listed_symbols
        ],
        "sectors": [
            {"symbol": symbol, "sector": sector} for symbol, sector in sectors.items()
        ],
        "stock_bars": [
            line
            for symbol, days in calendars.items()
            for line in _make_price_lines(symbol, days, line_ids, rng)
        ],
        "fund_bars": [
            line
            for symbol in funds
            for line in _make_price_lines(symbol, DAYS, line_ids, rng)
        ],
        "news_articles": _make_articles(rng),
        "news_responses": _make_responses(rng),
        "sentiment_words": [
            {"word": word, "polarity": polarity} for word, polarity in WORDS.items()
        ],
        "model_trees": make_random_trees("baseline", 3, 2, rng)
        + make_random_trees("tuned", 5, 5, rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _make_evening_timestamp(day: date, days_late: int = 0) -> datetime:
    return datetime(day.year, day.month, day.day, 23, 30) + timedelta(days_late)


def _make_price_lines(
    symbol: str, days: list[date], line_ids: count, rng: random.Random
) -> list[dict]:
    header = dict.fromkeys(BAR_VALUE_COLUMNS, symbol) | {
        "date": rng.choice(["Ticker", " Ticker", "", None])
    }
    lines = [header | {"fetched_at": _make_evening_timestamp(DAYS[0])}]
    close = 100.0
    for day_index, day in enumerate(days):
        if not (symbol == "FLAT" and 20 < day_index < 80):
            close = round(close * (1 + rng.gauss(0, 0.02)), 2)
        cells = [
            close,
            close + 1,
            close - 1,
            close + rng.choice([-0.5, 0, 0.5]),
            rng.randrange(10**6),
        ]
        line = dict(zip(BAR_VALUE_COLUMNS, map(str, cells), strict=True)) | {
            "date": str(day),
            "fetched_at": _make_evening_timestamp(day),
        }
        edge_case = rng.randrange(40) if len(days) > 1 else None
        if edge_case in (0, 1, 2):
            line[
                rng.choice(
                    BAR_VALUE_COLUMNS[1:] if symbol == "FLAT" else BAR_VALUE_COLUMNS
                )
            ] = rng.choice(EDGE_CASE_CELLS)
        elif edge_case == 3:
            line["volume"] = rng.choice(EDGE_CASE_VOLUMES)
        elif edge_case == 4:
            line["date"] = rng.choice([*EDGE_CASE_DATES, f" {day}  "])
        elif edge_case == 5:
            line["fetched_at"] = _make_evening_timestamp(day, rng.randrange(250))
        elif edge_case == 6:
            lines.append(line | {"close": "55.5"})
            line["fetched_at"] = _make_evening_timestamp(day, rng.choice([0, 100]))
        if symbol == "B.B" and day_index in (2, 3, 60):
            line["close"] = "0" if day_index == 60 else None
        lines.append(line)
    lines_with_ids = [
        line | {"symbol": symbol, "line_id": next(line_ids)} for line in lines
    ]
    return lines_with_ids + lines_with_ids[::9]


def _make_text(rng: random.Random) -> str | None:
    return (
        rng.choice(EDGE_CASE_TEXTS)
        if rng.random() < 0.3
        else " ".join(rng.choices([*WORDS, "flat", "day"], k=3))
    )


def _make_articles(rng: random.Random) -> list[dict]:
    articles = []
    for i in range(900):
        symbol = rng.choice(
            [
                "AAA",
                "AAA",
                "AAA",
                "B.B",
                "007",
                "É/50% +",
                "OFF",
                "NOBARS",
                "UNLISTED",
                "_U",
            ]
        )
        day = DAYS[0] + timedelta(rng.randrange(390))
        # Late-arriving data: all stored articles for _U arrive after its fetched articles are already in use.
        fetched_at = (
            _make_evening_timestamp(DAYS[-1])
            if symbol == "_U"
            else _make_evening_timestamp(day, rng.choice([0, 0, 0, 1, 2, 90]))
        )
        text_fields = {"headline": _make_text(rng), "summary": _make_text(rng)}
        articles.append(
            {
                "article_id": i // 2,
                "symbol": symbol,
                "date": day,
                "fetched_at": fetched_at,
                **text_fields,
            }
        )
    return articles + articles[::20]


def _make_responses(rng: random.Random) -> list[dict]:
    responses = []
    for response_id in range(120):
        from_date = date(2025, 4, 1) + timedelta(7 * rng.randrange(52))
        start_epoch_seconds = (from_date - date(1970, 1, 1)).days * 86_400
        items = [
            {
                "datetime": start_epoch_seconds + rng.randrange(8 * 86_400),
                "headline": _make_text(rng),
            }
            for _ in range(4)
        ]
        is_edge_case = response_id < len(EDGE_CASE_BODIES)
        responses.append(
            {
                "response_id": response_id,
                "symbol": (
                    "c-c"
                    if is_edge_case
                    else rng.choice(["AAA", "c-c", "_U", "FLAT", "UNLISTED"])
                ),
                "from_date": from_date,
                "to_date": from_date + timedelta(rng.choice([7, 7, 7, 6])),
                "status": (
                    200 if is_edge_case else rng.choice([200, 200, 200, 200, 429, None])
                ),
                "body": (
                    EDGE_CASE_BODIES[response_id] if is_edge_case else json.dumps(items)
                ),
                "fetched_at": _make_evening_timestamp(
                    from_date, rng.choice([8, 8, 60])
                ),
            }
        )
    return responses


def make_random_trees(
    model: str, tree_count: int, max_depth: int, rng: random.Random
) -> list[dict]:
    """Build a node table of unbalanced trees with non-contiguous IDs. The last tree is a single leaf."""
    scales = dict.fromkeys(MODEL_FEATURES, 0.02) | {
        "volume_lag1": 1e6,
        "symbol_id": 9,
        "sentiment_score_lag1": 0.5,
    }
    del scales["beta_30_lag1"]
    nodes = []

    def build_subtree(tree_no: int, node_no: int, remaining_depth: int) -> int:
        node = {"model": model, "tree_no": tree_no, "node_no": node_no}
        node |= dict.fromkeys(["threshold", "leaf_value", "gain"], 0.0)
        if remaining_depth == 0 or (node_no and rng.random() < 0.2):
            node |= {
                "feature": "leaf",
                "left_no": -1,
                "right_no": -1,
                "cover": rng.randrange(1, 99),
            }
            node["leaf_value"] = rng.gauss(0, 0.4)
        else:
            feature = rng.choice(list(scales))
            children = (3 * node_no + 2, 3 * node_no + 1)
            node |= {
                "feature": feature,
                "left_no": children[0],
                "right_no": children[1],
                "gain": rng.random(),
            }
            node["threshold"] = rng.uniform(-0.3, 1) * scales[feature]
            node["cover"] = sum(
                build_subtree(tree_no, child, remaining_depth - 1) for child in children
            )
        nodes.append(node)
        return node["cover"]

    for tree_index in range(tree_count):
        build_subtree(
            2 * tree_index, 0, max_depth if tree_index < tree_count - 1 else 0
        )
    return nodes


def make_feature_matrix(symbols: int, days: int, seed: int = 0) -> pd.DataFrame:
    """Generate a feature matrix whose label depends on sentiment and an interaction between two returns."""
    rng = np.random.default_rng(seed)
    num_rows = symbols * days
    pdf = pd.DataFrame({name: rng.normal(0, 0.02, num_rows) for name in LAG_FEATURES})
    pdf["volume_lag1"] = np.exp(rng.normal(13, 2, num_rows)).round()
    pdf["sentiment_score_lag1"] = rng.uniform(-1, 1, num_rows) * (
        rng.random(num_rows) < 0.6
    )
    pdf["symbol_id"] = np.repeat(np.arange(symbols, dtype="int32"), days)
    pdf["symbol"] = [f"S{symbol_id:03}" for symbol_id in pdf.symbol_id]
    pdf["date"] = [date(2025, 4, 1) + timedelta(day) for day in range(days)] * symbols
    both_returns_positive = (pdf.daily_return_lag1 > 0) & (pdf.market_return_lag1 > 0)
    log_odds = 4 * pdf.sentiment_score_lag1 + 1.5 * both_returns_positive - 0.4
    pdf["label"] = (rng.random(num_rows) < 1 / (1 + np.exp(-log_odds))).astype("int32")
    pdf["best_guess"] = (log_odds > 0).astype("int32")
    return pdf
