"""Compare stocks with their market and sector fund benchmarks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    date_sub,
    explode,
    inline,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
)

from tickerframe.functions import series
from tickerframe.functions.signals import excess_return
from tickerframe.functions.stats import pearson_corr, round_for_comparison
from tickerframe.operators import frames
from tickerframe.operators.bars import with_returns
from tickerframe.operators.rolling import with_comovement
from tickerframe.operators.selection import filter_by_symbols
from tickerframe.schemas import CLEAN, VERSIONED_BARS
from tickerframe.settings import DEFAULTS, Settings


def compute_market_returns(bars: DataFrame, market_symbol: str) -> DataFrame:
    """Return ``date`` and ``market_return``, marked for broadcast since there is at most one row per day."""
    returns = with_returns(bars.filter(col("symbol") == market_symbol))
    return broadcast(returns.select("date", col("daily_return").alias("market_return")))


def few_fund_names(
    sectors: DataFrame, settings: Settings = DEFAULTS
) -> list[str] | None:
    """Return the fund symbols in ``sectors``, or ``None`` if funds times calendar days exceeds the broadcast limit."""
    max_funds = frames.BROADCAST_ROWS // settings.days
    fund_symbols = [
        row.sector for row in sectors.select("sector").distinct().take(max_funds + 1)
    ]
    return sorted(fund_symbols) if len(fund_symbols) <= max_funds else None


def compute_sector_returns(
    bars: DataFrame, sectors: DataFrame, fund_symbols: Sequence[str] | None = None
) -> DataFrame:
    """Return ``sector``, ``date`` and ``sector_return`` for every fund in ``sectors``.

    If ``fund_symbols`` (from ``few_fund_names``) is given, the filter is pushed down to the scan and the
    returns are broadcast. Otherwise, the funds are selected and joined with shuffle joins.
    """
    if fund_symbols is None:
        fund_bars = filter_by_symbols(
            bars, sectors.select(col("sector").alias("symbol")).distinct()
        )
    else:
        fund_bars = bars.filter(col("symbol").isin(*fund_symbols))
    returns = with_returns(fund_bars).selectExpr(
        "symbol AS sector", "date", "daily_return AS sector_return"
    )
    return returns if fund_symbols is None else broadcast(returns)


def lookup_sector(df: DataFrame, sectors: DataFrame) -> DataFrame:
    """Add each stock's ``sector``, dropping stocks without one."""
    return df.join(sectors, "symbol")


def _with_benchmark_metrics(
    df: DataFrame, benchmark: str, suffix: str, window: int
) -> DataFrame:
    metrics = {
        f"excess_return{suffix}": excess_return(col("daily_return"), col(benchmark)),
        f"corr_30{suffix}": col("rolling.correlation"),
        f"beta_30{suffix}": col("rolling.beta"),
    }
    return (
        with_comovement(df, "daily_return", benchmark, {"rolling": window})
        .withColumns(metrics)
        .drop("rolling")
    )


def join_market(
    returns: DataFrame, market_returns: DataFrame, window: int = DEFAULTS.window
) -> DataFrame:
    """Inner join market returns on date, and add excess return, correlation and beta against the market."""
    return _with_benchmark_metrics(
        returns.join(market_returns, "date"), "market_return", "", window
    )


def join_sector(
    returns: DataFrame, sector_returns: DataFrame, window: int = DEFAULTS.window
) -> DataFrame:
    """Inner join sector returns on sector and date, and add excess return, correlation and beta against the fund."""
    return _with_benchmark_metrics(
        returns.join(sector_returns, ["sector", "date"]),
        "sector_return",
        "_sector",
        window,
    )


def build_clean_features(
    stock_bars: DataFrame,
    sectors: DataFrame,
    market_returns: DataFrame,
    sector_returns: DataFrame,
    window: int = DEFAULTS.window,
) -> DataFrame:
    """Enrich bars with daily return, plus excess return, correlation and beta against the market and sector.

    Order matters: returns use the stock's own trading days, and the market windows are computed before
    the sector join, so a date missing only from the sector fund does not affect other rows' market columns.
    """
    returns = with_returns(lookup_sector(stock_bars, sectors))
    passthrough_columns = [
        name for name in stock_bars.columns if name not in VERSIONED_BARS.names
    ]
    return join_sector(
        join_market(returns, market_returns, window), sector_returns, window
    ).selectExpr(*CLEAN.names, *passthrough_columns)


def compute_rolling_market_stats(
    stock_bars: DataFrame,
    market_returns: DataFrame,
    windows: Sequence[int] = (20, 30, 50),
) -> DataFrame:
    """Compute rolling covariance, market variance, correlation and beta for each row and window size."""
    window_sizes = {f"last_{size}": size for size in windows}
    return (
        with_comovement(
            with_returns(stock_bars).join(market_returns, "date"),
            "daily_return",
            "market_return",
            window_sizes,
        )
        .select("symbol", "date", inline(array(*window_sizes)))
        .withColumnRenamed("benchmark_variance", "market_variance")
    )


def flag_benchmark_days(
    days: DataFrame, market_returns: DataFrame, sector_returns: DataFrame
) -> DataFrame:
    """Add ``has_market`` and ``has_sector`` flags to rows with a ``date`` and a nullable ``sector``."""
    return (
        days.join(
            market_returns.select("date", lit(True).alias("has_market")), "date", "left"
        )
        .join(
            sector_returns.select("sector", "date", lit(True).alias("has_sector")),
            ["sector", "date"],
            "left",
        )
        .fillna(False, ["has_market", "has_sector"])
    )


def find_calendar_gaps(
    stock_bars: DataFrame,
    sectors: DataFrame,
    market_returns: DataFrame,
    sector_returns: DataFrame,
) -> DataFrame:
    """Return the dates on which a stock's trading calendar differs from those of its benchmarks."""
    date_ranges = stock_bars.join(sectors, "symbol", "left").select(
        "symbol",
        "sector",
        col("date").alias("bar_date"),
        coalesce(date_sub(series.next_date(), 1), "date").alias("eve_of_next_bar"),
    )
    days = date_ranges.withColumn(
        "date", explode(sequence("bar_date", "eve_of_next_bar"))
    )
    gap_type = (
        when(col("date") != col("bar_date"), when(col("has_market"), "stock_missing"))
        .when(~col("has_market"), "market_missing")
        .when(~col("has_sector"), "sector_missing")
    )
    return (
        flag_benchmark_days(days, market_returns, sector_returns)
        .select("symbol", "date", gap_type.alias("gap"))
        .dropna(subset="gap")
    )


def find_best_sector_fit(
    stock_bars: DataFrame,
    sectors: DataFrame,
    sector_returns: DataFrame,
    min_pairs: int = 30,
    salts: int = 1,
) -> DataFrame:
    """Return each stock's most correlated sector fund alongside its mapped sector.

    Joined fund returns are partially aggregated per stock and fund in the stage that computes the stock's
    returns. If there are too many funds to broadcast, pass ``salts``: date is a low-cardinality join key,
    so it is salted into that many buckets by symbol.
    """
    returns = with_returns(stock_bars).dropna(subset="daily_return")
    sector_returns = sector_returns.dropna(subset="sector_return")
    salted_sector_returns = sector_returns.withColumn(
        "salt", explode(sequence(lit(0), lit(salts - 1)))
    )
    correlations = (
        returns.withColumn("salt", pmod(F.hash("symbol"), lit(salts)))
        .join(salted_sector_returns, ["date", "salt"])
        .groupBy("symbol", col("sector").alias("best_sector"))
        .agg(
            pearson_corr(col("daily_return"), col("sector_return"), spread=0.0).alias(
                "correlation"
            ),
            count("*").alias("pair_count"),
        )
        .filter((col("pair_count") >= min_pairs) & col("correlation").isNotNull())
    )
    best_fit = min_by(
        struct("best_sector", "correlation", "pair_count"),
        struct(-round_for_comparison("correlation"), "best_sector"),
    )
    return (
        correlations.groupBy("symbol")
        .agg(best_fit.alias("best"))
        .select("symbol", "best.*")
        .join(sectors.withColumnRenamed("sector", "mapped_sector"), "symbol", "left")
        .withColumn("agrees", col("best_sector").eqNullSafe(col("mapped_sector")))
    )
