"""Catalog of the tables that jobs write to an output folder."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickerframe import schemas
from tickerframe.session import new_output_path
from tickerframe.sources.files import Folder
from tickerframe.sources.landing import Landing
from tickerframe.sources.tables import BatchId, StoredTable, TableSpec

log = logging.getLogger(__name__)

# Target input bytes per symbol bucket. With one year of data, this gives monthly partitions of about 170 MB.
BUCKET_BYTES = 2 << 30


def estimate_bucket_count(landing: Landing) -> int | None:
    """Return one bucket per ``BUCKET_BYTES`` of the largest landing table, or ``None`` if too few to saturate the cluster."""
    folder = Folder(landing.spark, landing.path)
    buckets = (
        max(
            folder.size(f"{table}.parquet") for table in ("stock_bars", "news_articles")
        )
        // BUCKET_BYTES
    )
    return buckets if buckets > landing.spark.sparkContext.defaultParallelism else None


class Warehouse:
    """The tables under one output folder. ``buckets`` sets the number of symbol buckets for new tables."""

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets

        self.bars = self._daily("bars", schemas.VERSIONED_BARS)
        self.clean = self._daily("clean", schemas.CLEAN)
        self.price_chart = self._by_symbol("price_chart", schemas.PRICE_CHART, "date")
        self.market_stats = self._by_symbol("market_stats", schemas.MARKET_STATS)
        self.market_days = self._daily("market_days", schemas.MARKET_DAYS)
        self.bar_doubts = self._daily("bar_doubts", schemas.BAR_ANOMALIES)

        self.news = self.table(
            TableSpec("news", schemas.LANDED_NEWS, by_symbol=True, month_of="date")
        )
        self.news_origins = self._by_symbol("news_origins", schemas.NEWS_ORIGINS)
        self.fetched_news = self.table(
            TableSpec("fetched_news", schemas.FETCHED_NEWS, by_symbol=True)
        )
        self.fetch_health = self.table(
            TableSpec("fetch_health", schemas.FETCH_HEALTH, ("fetch_date", "outcome"))
        )
        self.article_scores = self.table(
            TableSpec("article_scores", schemas.ARTICLE_SCORES)
        )
        self.daily_sentiment = self._daily(
            "daily_sentiment", schemas.DAILY_SENTIMENT, "origin"
        )
        self.landed_sentiment = self._daily(
            "landed_sentiment", schemas.LANDED_SENTIMENT
        )
        self.bars_and_news = self._daily("bars_and_news", schemas.BARS_AND_NEWS)

        self.processed = self._daily("processed", schemas.PROCESSED)
        self.feature_cache = self._daily("feature_cache", schemas.FEATURES)
        self.master = self._daily("master", schemas.MASTER)
        self.symbol_ids = self.table(
            TableSpec("symbol_ids", schemas.SYMBOL_IDS, ("symbol",))
        )

        self.grid_results = self.table(TableSpec("grid_results", schemas.GRID_RESULTS))
        self.shap_values = self.table(TableSpec("shap_values", schemas.SHAP_VALUES))
        self.predicted_returns = self.table(
            TableSpec("predictions/returns", schemas.PREDICTED_RETURNS)
        )
        self.forecasts = self.table(
            TableSpec(
                "forecasts",
                schemas.FORECASTS,
                ("symbol", "as_of_date"),
                by_symbol=True,
                month_of="as_of_date",
            )
        )
        self.next_day_features = self._by_symbol(
            "next_day_features", schemas.NEXT_DAY_FEATURES
        )
        self.latest_forecasts = self._by_symbol("latest_forecasts", schemas.FORECASTS)

        self.rejected_lines = self._quarantine(
            "price_lines", schemas.REJECTED_LINES, "source_table", "line_id"
        )
        self.unusable_responses = self._quarantine(
            "responses", schemas.UNUSABLE_RESPONSES, "response_id"
        )

    @classmethod
    def fresh(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared folder, for runs that have no output folder."""
        return cls(spark, new_output_path(spark, "warehouse"))

    def table(self, spec: TableSpec) -> StoredTable:
        """Return the table described by ``spec`` in this warehouse."""
        return StoredTable(self.spark, self.root, spec, self.buckets)

    def tables(self) -> list[StoredTable]:
        """Return all tables except job-specific models, predictions and reports."""
        return [
            value for value in vars(self).values() if isinstance(value, StoredTable)
        ]

    def predictions(self, job: str) -> StoredTable:
        """Return the direction predictions table for ``job``."""
        return self.table(TableSpec(f"predictions/{job}", schemas.PREDICTIONS))

    def write_report(self, name: str, df: DataFrame) -> None:
        """Write a report as a table, since a list of symbols can be far too long to log."""
        table = self.table(TableSpec(f"reports/{name}", df.schema))
        table.write(df, notes={"schema": df.schema.jsonValue()})
        log.info("wrote report %s", table.path)

    def extend_report(self, name: str, df: DataFrame, batch: BatchId) -> None:
        """Append rows to a report, skipping ``batch`` if it was already committed."""
        table = self.table(TableSpec(f"reports/{name}", df.schema))
        if not table.exists():
            self.write_report(name, df.limit(0))
        table.append(df, batch)
        log.info("added to report %s", table.path)

    def read_report(self, name: str) -> DataFrame:
        """Read the latest version of a report."""
        metadata = self.table(TableSpec(f"reports/{name}", StructType())).notes()
        if not metadata:
            raise FileNotFoundError(f"no report {name!r} in {self.root}")
        return self.table(
            TableSpec(f"reports/{name}", StructType.fromJson(metadata["schema"]))
        ).read()

    def _by_symbol(
        self, name: str, schema: StructType, *extra_keys: str
    ) -> StoredTable:
        return self.table(
            TableSpec(name, schema, ("symbol", *extra_keys), by_symbol=True)
        )

    def _quarantine(
        self, name: str, schema: StructType, *extra_keys: str
    ) -> StoredTable:
        """Return a quarantine table partitioned by fetch month, so a batch is checked against recent rows only."""
        key = ("symbol", "fetched_at", *extra_keys)
        return self.table(
            TableSpec(
                f"quarantine/{name}", schema, key, by_symbol=True, month_of="fetched_at"
            )
        )

    def _daily(self, name: str, schema: StructType, *extra_keys: str) -> StoredTable:
        """Return a table partitioned by month as well as symbol bucket, to suit daily updates."""
        return self.table(
            TableSpec(
                name,
                schema,
                ("symbol", "date", *extra_keys),
                by_symbol=True,
                month_of="date",
            )
        )
