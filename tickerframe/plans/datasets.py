"""Definitions of the tables derived from the landing tables.

Each attribute is built lazily on first access, so a job computes only the tables and columns that it needs.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tickerframe.models.classifiers import (
    Classifier,
    OnnxClassifier,
    WordListClassifier,
)
from tickerframe.operators import (
    bars,
    benchmarks,
    news,
    sentiment,
    splits,
    training_tables,
)
from tickerframe.operators.frames import union_by_name
from tickerframe.operators.selection import (
    Selection,
    get_modelled_symbols,
    filter_by_symbols,
)
from tickerframe.schemas import MODEL_FEATURES
from tickerframe.session import checkpoint, materialize_as_parquet, run_concurrently
from tickerframe.settings import DEFAULTS, Settings
from tickerframe.sources.landing import Landing
from tickerframe.sources.tables import StoredTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Datasets:
    """Lazily built DataFrames derived from a landing directory.

    Attributes:
        landing: Source of the landing tables.
        settings: Date range, market and other shared parameters.
        classifier: Sentiment classifier for articles. Defaults to the word list in the landing directory.
        stored: Warehouse tables to read instead of recomputing, keyed by table name.
        skipped: Symbols to exclude from the modelled stocks because their results are already stored.
    """

    landing: Landing
    settings: Settings = DEFAULTS
    classifier: Classifier | None = None
    stored: Mapping[str, StoredTable] = field(default_factory=dict)
    skipped: DataFrame | None = None

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
    ) -> Self:
        """Create datasets over all landing data in ``data_dir``."""
        return cls(Landing(spark, data_dir), settings)

    def landed(self, landing: Landing) -> Self:
        """Return a copy that reads from another landing source, such as one limited to a single period."""
        return replace(self, landing=landing)

    def reading(self, *tables: StoredTable) -> Self:
        """Return a copy that reads the given stored tables: bars, clean, news, daily sentiment or master."""
        return replace(
            self, stored={**self.stored, **{table.spec.name: table for table in tables}}
        )

    def with_text_model(self) -> Self:
        """Return a copy that scores untruncated articles with the ONNX model in the ``text_model`` landing table."""
        classifier = OnnxClassifier.from_table(self.landing.read("text_model"))
        return replace(
            self,
            settings=replace(self.settings, text_limit=None),
            classifier=classifier,
        )

    def without(self, symbols: DataFrame) -> Self:
        """Return a copy that excludes ``symbols`` from feature and news computation."""
        return replace(self, skipped=symbols.select("symbol").distinct())

    @cached_property
    def tickers(self) -> DataFrame:
        """Listed stocks, filtered to ``settings.symbols`` if set."""
        tickers_df = self.landing.read("tickers")
        selected_symbols = self.settings.symbols
        return (
            tickers_df
            if selected_symbols is None
            else tickers_df.filter(col("symbol").isin(*selected_symbols))
        )

    @cached_property
    def sectors(self) -> DataFrame:
        """Mapping from each stock to its sector fund."""
        return self.landing.read("sectors")

    @cached_property
    def stocks(self) -> DataFrame:
        """Symbols of the modelled stocks."""
        return self._unless_skipped(get_modelled_symbols(self.tickers))

    @cached_property
    def all_lines(self) -> DataFrame:
        """All raw price records, tagged with their ``source_table``."""
        tables = ("stock_bars", "fund_bars")
        return union_by_name(
            self.landing.read(name).withColumn("source_table", lit(name))
            for name in tables
        )

    @cached_property
    def stock_lines(self) -> DataFrame:
        """Valid, typed ``stock_bars`` records within the date range."""
        return bars.accepted_lines(self.landing.read("stock_bars"), self.settings)

    @cached_property
    def fund_lines(self) -> DataFrame:
        """Valid, typed ``fund_bars`` records within the date range."""
        return bars.accepted_lines(self.landing.read("fund_bars"), self.settings)

    @cached_property
    def accepted_lines(self) -> DataFrame:
        """Union of the valid stock and fund records, including unlisted symbols."""
        return self.stock_lines.unionByName(self.fund_lines)

    @cached_property
    def rejected_lines(self) -> DataFrame:
        """Malformed price records."""
        return bars.rejected_lines(self.all_lines)

    @cached_property
    def bars(self) -> DataFrame:
        """Bars of the listed stocks and the funds, deduplicated by symbol and date."""
        if "bars" in self.stored:
            return self.stored["bars"].read()
        return bars.combine_stock_and_fund_bars(
            self.stock_lines, self.fund_lines, self.tickers
        )

    @cached_property
    def candidate_bars(self) -> DataFrame:
        """Superset of the modelled stocks' bars. Other symbols are filtered out early only if that needs no shuffle."""
        if "bars" in self.stored:
            return self._read("bars")
        valid_df = self.accepted_lines
        return bars.deduplicate_bars(
            self._selection.pick(valid_df) if self._selection.few else valid_df
        )

    @cached_property
    def stock_bars(self) -> DataFrame:
        """Bars of the modelled stocks."""
        return filter_by_symbols(self.candidate_bars, self.stocks)

    @cached_property
    def benchmark_bars(self) -> DataFrame:
        """Superset of the benchmark bars. Stock records are scanned only if a benchmark is a listed stock."""
        if self._fund_names is None:
            return self.bars
        if "bars" in self.stored:
            return self.stored["bars"].read_symbols(
                [self.settings.market, *self._fund_names]
            )
        listed_df = self.landing.read("tickers").filter(
            col("symbol").isin(self.settings.market, *self._fund_names)
        )
        stock_bars_df = self.stock_lines.filter(
            col("symbol").isin([row.symbol for row in listed_df.collect()])
        )
        return bars.deduplicate_bars(self.fund_lines.unionByName(stock_bars_df))

    @cached_property
    def market(self) -> DataFrame:
        """Daily market returns."""
        return benchmarks.compute_market_returns(
            self.benchmark_bars, self.settings.market
        )

    @cached_property
    def funds(self) -> DataFrame:
        """Daily returns of the sector funds."""
        return benchmarks.compute_sector_returns(
            self.benchmark_bars, self.sectors, self._fund_names
        )

    @cached_property
    def clean(self) -> DataFrame:
        """Bars of the modelled stocks, enriched with market- and sector-relative metrics."""
        if "clean" in self.stored:
            return self._read("clean")
        return self._against_benchmarks(lambda: self.candidate_bars)

    @cached_property
    def news(self) -> DataFrame:
        """News articles for the modelled stocks."""
        if "news" in self.stored:
            return self._read("news")
        articles = self.landing.read("news_articles")
        responses = self.landing.read("news_responses")
        return news.select_news_by_origin(
            self._selection, articles, responses, self.settings.time_zone
        )

    @cached_property
    def stocks_with_news(self) -> DataFrame:
        """Modelled stocks with at least one article."""
        source_df = (
            self._read("daily_sentiment")
            if "daily_sentiment" in self.stored
            else self.news
        )
        return checkpoint(source_df.select("symbol").distinct())

    def score(self, articles: DataFrame) -> DataFrame:
        """Add sentiment scores to ``articles``."""
        return sentiment.score_sentiment(
            articles, self._classifier, self.settings.text_limit
        )

    def scored_days(self, by: Sequence[str] = sentiment.DAY_KEY) -> DataFrame:
        """Score and aggregate the news. If the symbols are too many to broadcast, filter after aggregating."""
        if "news" in self.stored or self._selection.few:
            return sentiment.compute_daily_totals(self.score(self.news), by=by)
        articles = self.landing.read("news_articles")
        responses = self.landing.read("news_responses")
        fallback_responses = self._selection.absent_from(articles).pick(responses)
        scored_df = self.score(
            news.union_article_sources(
                articles, fallback_responses, self.settings.time_zone
            )
        )
        return filter_by_symbols(
            sentiment.compute_daily_totals(scored_df, by=by), self.stocks
        )

    @cached_property
    def sentiment_totals(self) -> DataFrame:
        """Article counts and score sums per modelled stock and day."""
        if "daily_sentiment" in self.stored:
            return self._read("daily_sentiment")
        totals_df = self.scored_days()
        if not self.scoring_can_fail:
            return totals_df
        totals_df = checkpoint(totals_df)
        if failed_count := totals_df.agg(F.sum("failed_count")).first()[0]:
            log.warning(
                "the classifier failed on %d articles, which score 0", failed_count
            )
        return totals_df

    @property
    def scoring_can_fail(self) -> bool:
        """Whether ``sentiment_totals`` runs a custom classifier. The default word list classifier never fails."""
        return self.classifier is not None and "daily_sentiment" not in self.stored

    @cached_property
    def daily_sentiment(self) -> DataFrame:
        """Mean sentiment score per modelled stock and day."""
        return sentiment.daily_sentiment(self.sentiment_totals)

    @cached_property
    def clean_with_sentiment(self) -> DataFrame:
        """Clean rows joined with the daily ``sentiment_score``, which is null on days without news."""
        if "clean" in self.stored:
            return sentiment.join_sentiment(
                self.clean, self.daily_sentiment, by_symbol=True
            )
        # Bars and daily scores are both already partitioned by symbol and date, so joining here avoids another shuffle.
        return self._against_benchmarks(
            lambda: sentiment.join_sentiment(self.candidate_bars, self.daily_sentiment)
        )

    @cached_property
    def filled(self) -> DataFrame:
        """Clean rows with sentiment, with missing numeric values filled with 0."""
        return training_tables.filter_dates_and_fill_missing(
            self.clean_with_sentiment, self.settings
        )

    @cached_property
    def features(self) -> DataFrame:
        """Rows of the master table before ``symbol_id`` is added."""
        return training_tables.build_feature_rows(self.filled)

    @cached_property
    def master(self) -> DataFrame:
        """The master table, materialized so that repeated reads are cheap."""
        if "master" in self.stored:
            return self.stored["master"].read()
        return training_tables.encode_symbols(materialize_as_parquet(self.features))

    def matrix(self, features: Sequence[str] = MODEL_FEATURES) -> splits.TimeSplit:
        """Return a materialized, time-based split of the master table's symbol, date, ``features`` and label."""
        columns = ["symbol", "date", *features, "label"]
        if "master" in self.stored:
            labelled_df = training_tables.with_label(self.master)
        else:
            computed_columns = [name for name in columns if name != "symbol_id"]
            labelled_df = materialize_as_parquet(
                training_tables.with_label(self.features).select(*computed_columns)
            )
        needs_symbol_ids = (
            "symbol_id" in features and "symbol_id" not in labelled_df.columns
        )
        timeline, matrix_df = run_concurrently(
            self.landing.spark,
            lambda: splits.Timeline.of(labelled_df),
            lambda: (
                training_tables.encode_symbols(labelled_df)
                if needs_symbol_ids
                else labelled_df
            ),
        )
        return splits.split_by_time(
            matrix_df.select(*columns), self.settings.train_share, timeline
        )

    @cached_property
    def _selection(self) -> Selection:
        return Selection.of(self.stocks)

    @cached_property
    def _fund_names(self) -> list[str] | None:
        return benchmarks.few_fund_names(self.sectors, self.settings)

    @cached_property
    def _classifier(self) -> Classifier:
        return self.classifier or WordListClassifier.from_table(
            self.landing.read("sentiment_words")
        )

    def _against_benchmarks(self, get_bars: Callable[[], DataFrame]) -> DataFrame:
        """Add benchmark features. Both join sides trigger small size-check jobs, so they are built concurrently."""
        bars_df, funds_df = run_concurrently(
            self.landing.spark, get_bars, lambda: self.funds
        )
        modelled_sectors = filter_by_symbols(self.sectors, self.stocks)
        return benchmarks.build_clean_features(
            bars_df, modelled_sectors, self.market, funds_df, self.settings.window
        )

    def _read(self, table: str) -> DataFrame:
        stored_table = self.stored[table]
        symbols = self.settings.symbols
        return self._unless_skipped(
            stored_table.read()
            if symbols is None
            else stored_table.read_symbols(symbols)
        )

    def _unless_skipped(self, df: DataFrame) -> DataFrame:
        return (
            df if self.skipped is None else df.join(self.skipped, "symbol", "left_anti")
        )
