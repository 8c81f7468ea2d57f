"""Filter rows by a symbol list that grows with the data, allowing for skewed symbols."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    count,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from tickerframe.operators import frames

# A symbol is salted if it holds more than 1 / SHARES of the rows, so there are fewer than SHARES hot keys.
SHARES = 10_000


def get_modelled_symbols(tickers: DataFrame) -> DataFrame:
    """Return the symbols for which features and forecasts are built."""
    return tickers.filter("modelled").select("symbol")


def filter_by_symbols(df: DataFrame, symbols: DataFrame) -> DataFrame:
    """Keep the rows of the given symbols. Intended for tables whose rows per symbol are bounded by the calendar."""
    return df.join(symbols.select("symbol"), "symbol", "left_semi")


@dataclass(frozen=True)
class Selection:
    """A size-aware symbol list for filtering directly scanned tables with unbounded rows per symbol.

    Attributes:
        symbols: One row per symbol.
        few: Whether the list is small enough to broadcast.
    """

    symbols: DataFrame
    few: bool

    @classmethod
    def of(cls, symbols: DataFrame) -> "Selection":
        """Create a selection, counting the symbols to decide whether to broadcast them."""
        return cls(symbols.select("symbol"), symbols.count() <= frames.BROADCAST_ROWS)

    def absent_from(self, df: DataFrame) -> "Selection":
        """Return the selected symbols that do not appear in ``df``."""
        return Selection(
            self.symbols.join(df.select("symbol").distinct(), "symbol", "left_anti"),
            self.few,
        )

    def pick(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to these symbols, using a broadcast join if the list is small and a salted join otherwise."""
        if self.few:
            return filter_by_symbols(df, broadcast(self.symbols))
        rows_per_bucket = df.count() // SHARES + 1
        bucket_counts = df.groupBy("symbol").agg(
            ceil(count("*") / rows_per_bucket).alias("parts")
        )
        hot_keys = broadcast(bucket_counts.filter("parts > 1"))

        def with_bucket_count(join_side: DataFrame) -> DataFrame:
            return join_side.join(hot_keys, "symbol", "left").fillna(1, "parts")

        # Salting by scan position spreads even exact duplicates, and a retried scan produces the same salts.
        with_row_id = df.withColumn("place", monotonically_increasing_id())
        salted_rows = with_bucket_count(with_row_id).withColumn(
            "salt", pmod(xxhash64("place"), "parts")
        )
        salted_symbols = with_bucket_count(self.symbols).selectExpr(
            "symbol", "explode(sequence(0, parts - 1)) AS salt"
        )
        return salted_rows.join(salted_symbols, ["symbol", "salt"], "left_semi").select(
            *df.columns
        )
