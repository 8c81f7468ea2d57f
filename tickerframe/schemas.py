"""Schemas of the landing and warehouse tables, and their shared column groups."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()

PRICE_COLUMNS = ("close", "high", "low", "open")
BAR_VALUE_COLUMNS = (*PRICE_COLUMNS, "volume")
RAW_BAR_COLUMNS = ("date", *BAR_VALUE_COLUMNS)
MARKET_COLUMNS = ("market_return", "excess_return", "corr_30", "beta_30")
SECTOR_COLUMNS = (
    "sector_return",
    "excess_return_sector",
    "corr_30_sector",
    "beta_30_sector",
)

# Columns lagged by one day to build the model features. The feature order is fixed.
LAGGED_COLUMNS = ("volume", "daily_return", *MARKET_COLUMNS, "sentiment_score")
LAG_FEATURES = tuple(f"{name}_lag1" for name in LAGGED_COLUMNS)
MODEL_FEATURES = (*LAG_FEATURES, "symbol_id")


def _build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


_DAY_KEY = _build_schema(symbol=STRING, date=DATE)
_TEXT = _build_schema(headline=STRING, summary=STRING)

# Landing tables.
TICKERS = _build_schema(symbol=STRING, modelled=BOOLEAN)
SECTORS = _build_schema(symbol=STRING, sector=STRING)
BAR_FILE = _build_schema(**dict.fromkeys(RAW_BAR_COLUMNS, STRING))
PRICE_LINES = _build_schema(
    _build_schema(line_id=LONG, symbol=STRING), BAR_FILE, fetched_at=TIMESTAMP
)
NEWS_ARTICLES = _build_schema(
    _build_schema(article_id=LONG), _DAY_KEY, _TEXT, fetched_at=TIMESTAMP
)
NEWS_RESPONSES = _build_schema(
    response_id=LONG,
    symbol=STRING,
    from_date=DATE,
    to_date=DATE,
    status=INT,
    body=STRING,
    fetched_at=TIMESTAMP,
)
SENTIMENT_WORDS = _build_schema(word=STRING, polarity=STRING)
TEXT_MODEL = _build_schema(file_name=STRING, content=BinaryType())
MODEL_TREES = _build_schema(
    model=STRING,
    tree_no=LONG,
    node_no=LONG,
    feature=STRING,
    threshold=DOUBLE,
    left_no=LONG,
    right_no=LONG,
    leaf_value=DOUBLE,
    gain=DOUBLE,
    cover=LONG,
)

# Warehouse price tables. Versioned bars keep their source line's metadata, so later lines can be ranked against them.
BARS = _build_schema(_DAY_KEY, **dict.fromkeys(PRICE_COLUMNS, DOUBLE), volume=LONG)
VERSIONED_BARS = _build_schema(BARS, fetched_at=TIMESTAMP, line_id=LONG)
REJECTED_LINES = _build_schema(
    PRICE_LINES, source_table=STRING, bad_column=STRING, bad_value=STRING
)
CLEAN = _build_schema(
    BARS, daily_return=DOUBLE, **dict.fromkeys(MARKET_COLUMNS + SECTOR_COLUMNS, DOUBLE)
)
PRICE_CHART = _build_schema(
    BARS,
    ma_20=DOUBLE,
    ma_50=DOUBLE,
    stock_cum_return=DOUBLE,
    market_cum_return=DOUBLE,
    direction=STRING,
)
MARKET_STATS = _build_schema(
    _DAY_KEY, row_count=LONG, daily_return=DOUBLE, corr_30=DOUBLE, beta_30=DOUBLE
)
MARKET_DAYS = _build_schema(_DAY_KEY, row_count=LONG)
BAR_ANOMALIES = _build_schema(BARS, daily_return=DOUBLE, reasons=ArrayType(STRING))

# Warehouse news tables. Daily sentiment is stored as sums, so later batches can update it incrementally.
ARTICLES = _build_schema(_DAY_KEY, _TEXT)
NEWS = _build_schema(ARTICLES, origin=STRING)
LANDED_NEWS = _build_schema(NEWS, fetched_at=TIMESTAMP, response_id=LONG)
NEWS_ORIGINS = _build_schema(symbol=STRING, origin=STRING, fetched_at=TIMESTAMP)
FETCHED_NEWS = _build_schema(_build_schema(response_id=LONG, item_no=INT), ARTICLES)
UNUSABLE_RESPONSES = _build_schema(NEWS_RESPONSES, outcome=STRING)
FETCH_HEALTH = _build_schema(
    fetch_date=DATE, outcome=STRING, response_count=LONG, item_count=LONG
)
ARTICLE_SCORES = _build_schema(
    _DAY_KEY,
    scored_text=STRING,
    label=STRING,
    confidence=DOUBLE,
    sentiment_score=DOUBLE,
    failed=BOOLEAN,
)
_TOTALS = _build_schema(
    _DAY_KEY, article_count=LONG, failed_count=LONG, score_sum=DOUBLE
)
LANDED_SENTIMENT = _build_schema(_TOTALS, late_count=LONG)
DAILY_SENTIMENT = _build_schema(_TOTALS, origin=STRING)
BARS_AND_NEWS = _build_schema(
    _TOTALS, bar=_build_schema(fetched_at=TIMESTAMP, line_id=LONG, close=DOUBLE)
)

# Warehouse training and model output tables.
PROCESSED = _build_schema(
    _DAY_KEY,
    close=DOUBLE,
    sentiment_score=DOUBLE,
    label=INT,
    sentiment_score_shifted=DOUBLE,
)
FEATURES = _build_schema(
    CLEAN, sentiment_score=DOUBLE, **dict.fromkeys(LAG_FEATURES, DOUBLE)
)
MASTER = _build_schema(FEATURES, symbol_id=INT)
SYMBOL_IDS = _build_schema(symbol=STRING, symbol_id=INT)
PREDICTIONS = _build_schema(
    _build_schema(model=STRING),
    _DAY_KEY,
    label=INT,
    log_odds=DOUBLE,
    probability=DOUBLE,
    prediction=INT,
)
SHAP_VALUES = _build_schema(
    _DAY_KEY,
    feature=STRING,
    label=INT,
    feature_value=DOUBLE,
    shap_value=DOUBLE,
    base_value=DOUBLE,
    log_odds=DOUBLE,
)
PREDICTED_RETURNS = _build_schema(
    _DAY_KEY, daily_return=DOUBLE, predicted_return=DOUBLE
)
NEXT_DAY_FEATURES = _build_schema(
    symbol=STRING, as_of_date=DATE, **dict.fromkeys(LAG_FEATURES, DOUBLE)
)
FORECASTS = _build_schema(
    symbol=STRING, as_of_date=DATE, probability=DOUBLE, prediction=INT
)
GRID_RESULTS = _build_schema(
    combination_no=INT,
    tree_count=INT,
    max_depth=INT,
    learning_rate=DOUBLE,
    row_share=DOUBLE,
    feature_share=DOUBLE,
    fold_count=INT,
    mean_accuracy=DOUBLE,
    is_best=BOOLEAN,
)
