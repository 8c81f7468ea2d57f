"""Incremental recomputation of derived tables for changed stocks, reading only the history they need."""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit

from tickerframe.operators import benchmarks
from tickerframe.operators.frames import create_local_dataframe, union_by_name
from tickerframe.operators.look_back import (
    filter_from_first_change,
    with_lookback_start,
)
from tickerframe.operators.selection import filter_by_symbols
from tickerframe.plans.datasets import Datasets
from tickerframe.session import checkpoint
from tickerframe.sources.warehouse import Warehouse


@dataclass(frozen=True, kw_only=True)
class IncrementalDatasets(Datasets):
    """Datasets derived from stored bars and sentiment. Rows are valid from each stock's first change onward.

    Attributes:
        warehouse: Source of the stored bars and daily sentiment.
        starts: One row per changed stock, with ``changed_from`` and ``read_from`` (the lookback start date).
    """

    warehouse: Warehouse
    starts: DataFrame

    @classmethod
    def of(
        cls,
        data: Datasets,
        warehouse: Warehouse,
        changes: DataFrame,
        with_sector: bool = True,
    ) -> Self:
        """Create datasets for the modelled stocks in ``changes``. With ``with_sector``, lookback days need a sector bar."""

        def build_datasets(starts: DataFrame) -> Self:
            return cls(
                data.landing,
                data.settings,
                data.classifier,
                warehouse=warehouse,
                starts=starts,
            )

        def flag_eligible_days(starts: DataFrame) -> DataFrame:
            candidate = build_datasets(starts)
            bars_df = candidate.candidate_bars.join(data.sectors, "symbol", "left")
            is_eligible = col("has_market") & (col("has_sector") | (not with_sector))
            return benchmarks.flag_benchmark_days(
                bars_df, candidate.market, candidate.funds
            ).withColumn("counts", is_eligible)

        modelled_changes = filter_by_symbols(changes, data.stocks)
        return build_datasets(
            with_lookback_start(
                modelled_changes,
                flag_eligible_days,
                data.settings.window,
                data.settings.start,
            )
        )

    def revised(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` to write: those on or after each stock's first change."""
        return filter_from_first_change(df, self.starts)

    def bars_since(self, starts: DataFrame) -> DataFrame:
        """Read the stored bars of each symbol in ``starts`` from its ``read_from`` date onward."""
        return self.warehouse.bars.read_since(starts)

    @cached_property
    def stocks(self) -> DataFrame:
        """Symbols of the changed stocks."""
        return self.starts.select("symbol")

    @cached_property
    def candidate_bars(self) -> DataFrame:
        """Bars of the changed stocks from their lookback start dates onward."""
        return self.bars_since(self.starts)

    @cached_property
    def benchmark_bars(self) -> DataFrame:
        """Bars of the market and the changed stocks' sector funds, from the close before the earliest ``read_from``."""
        market_df = create_local_dataframe(
            self.landing.spark, [(self.settings.market,)], "symbol string"
        )
        symbols_df = union_by_name(
            [
                market_df,
                filter_by_symbols(self.sectors, self.stocks).selectExpr(
                    "sector AS symbol"
                ),
            ]
        ).distinct()
        min_read_date = (
            self.starts.agg(F.min("read_from")).first()[0] or self.settings.end
        )
        benchmarks_df = symbols_df.withColumn("changed_from", lit(min_read_date))
        starts = with_lookback_start(
            benchmarks_df,
            lambda starts: self.bars_since(starts).withColumn("counts", lit(True)),
            1,
            self.settings.start,
        )
        return checkpoint(self.bars_since(starts))

    @cached_property
    def sentiment_totals(self) -> DataFrame:
        """Daily sentiment totals of the changed stocks from their lookback start dates onward."""
        return self.warehouse.daily_sentiment.read_since(self.starts)


def find_price_changes(data: Datasets, bars_df: DataFrame) -> DataFrame:
    """Return each stock's symbol with the earliest dates in ``bars_df`` for itself, its sector fund and the market."""
    first_dates = bars_df.groupBy(col("symbol").alias("source")).agg(
        F.min("date").alias("date")
    )
    source_col = explode(array("symbol", "sector")).alias("source")
    dependencies_df = data.stocks.join(data.sectors, "symbol", "left").select(
        "symbol", source_col
    )
    # Every stock depends on the market, so use a scalar subquery instead of a skewed join key.
    market_date = (
        first_dates.filter(col("source") == data.settings.market)
        .select("date")
        .scalar()
    )
    return union_by_name(
        [
            dependencies_df.join(first_dates, "source"),
            data.stocks.select("symbol", market_date.alias("date")),
        ]
    )
