"""Readers for the landing tables, each a Parquet file or directory named ``<table>.parquet``."""

from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import add_months, col, lit, trunc

from tickerframe import schemas
from tickerframe.operators.frames import union_by_name

LANDED_SCHEMAS = {
    "tickers": schemas.TICKERS,
    "sectors": schemas.SECTORS,
    "stock_bars": schemas.PRICE_LINES,
    "fund_bars": schemas.PRICE_LINES,
    "news_articles": schemas.NEWS_ARTICLES,
    "news_responses": schemas.NEWS_RESPONSES,
    "sentiment_words": schemas.SENTIMENT_WORDS,
    "model_trees": schemas.MODEL_TREES,
    "text_model": schemas.TEXT_MODEL,
}


@dataclass(frozen=True)
class Landing:
    """A directory of landing tables, optionally filtered to a ``fetched_at`` date range."""

    spark: SparkSession = field(repr=False)
    path: str
    landed_from: date | None = None
    landed_before: date | None = None

    def before(self, end_date: date) -> "Landing":
        """Return a view of the rows that landed before ``end_date``."""
        return replace(self, landed_before=end_date)

    def since(self, start_date: date) -> "Landing":
        """Return a view of the rows that landed on or after ``start_date``."""
        return replace(self, landed_from=start_date)

    def by_month(self, *tables: str) -> list["Landing"]:
        """Split the date range into one view per calendar month in which any of ``tables`` received rows."""
        month_start_col = trunc(col("fetched_at").cast("date"), "month").alias("first")
        months_df = union_by_name(
            self.read(table).select(month_start_col) for table in tables
        ).distinct()
        return [
            self.since(max(start, self.landed_from or start)).before(
                min(end, self.landed_before or end)
            )
            for start, end in sorted(
                months_df.withColumn("end", add_months("first", 1)).collect()
            )
        ]

    def read(self, table: str) -> DataFrame:
        """Read a table with its declared schema."""
        df = self.spark.read.schema(LANDED_SCHEMAS[table]).parquet(
            f"{self.path}/{table}.parquet"
        )
        return self._within_period(df)

    def stream(
        self,
        table: str,
        max_files_per_trigger: int | None = None,
        max_file_age_days: int = 400,
    ) -> DataFrame:
        """Read a table as a file stream with its declared schema.

        Spark tracks the name of every file at most ``max_file_age_days`` older than the newest file and ignores
        older ones. Files moved into the directory keep their modification time, so the default is deliberately large.
        """
        reader = self.spark.readStream.schema(LANDED_SCHEMAS[table])
        if max_files_per_trigger is not None:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        reader = reader.option("maxFileAge", f"{max_file_age_days}d")
        # The braces turn the path into a glob, so the file source accepts a single file as well as a directory.
        return self._within_period(reader.parquet(f"{self.path}/{{{table}.parquet}}"))

    def _within_period(self, df: DataFrame) -> DataFrame:
        if "fetched_at" not in df.columns:
            return df
        if self.landed_from is not None:
            df = df.filter(
                col("fetched_at")
                >= lit(self.landed_from.isoformat()).cast("timestamp_ntz")
            )
        if self.landed_before is not None:
            df = df.filter(
                col("fetched_at")
                < lit(self.landed_before.isoformat()).cast("timestamp_ntz")
            )
        return df
