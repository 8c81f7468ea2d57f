"""Pipeline stages. Each writes one table, along with its quarantined records and reports, and returns the stored rows."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickerframe.operators import bars, charts, news, sentiment, training_tables
from tickerframe.operators.status import first_missing, table_summary
from tickerframe.plans.datasets import Datasets
from tickerframe.schemas import BARS, NEWS
from tickerframe.session import checkpoint, materialize_as_parquet, run_concurrently
from tickerframe.sources.tables import StoredTable
from tickerframe.sources.warehouse import Warehouse

UNSCORED_REPORT = "days_with_unscored_articles"


def ingest_bars(data: Datasets, warehouse: Warehouse) -> DataFrame:
    """Write the typed bars, quarantine malformed records and report the listed stocks without bars."""
    run_concurrently(
        warehouse.spark,
        lambda: _store_bars(warehouse.bars, data),
        lambda: warehouse.rejected_lines.write(data.rejected_lines),
    )
    stored_df = warehouse.bars.read()
    warehouse.write_report(
        "stocks_without_bars", first_missing(data.tickers, no_prices=stored_df)
    )
    return stored_df.select(*BARS.names)


def resample_bars(data: Datasets, warehouse: Warehouse) -> DataFrame:
    """Resample to weekly and monthly bars, and report the exact volume of periods that overflow a 64-bit integer."""
    resampled_df = materialize_as_parquet(bars.resample(data.bars))
    overflow_df = resampled_df.filter("volume IS NULL AND exact_volume IS NOT NULL")
    key_columns = ["symbol", "bar_interval", "period_start"]
    warehouse.write_report(
        "volume_overflows", overflow_df.select(*key_columns, "exact_volume")
    )
    return resampled_df.drop("exact_volume")


def build_clean(data: Datasets, warehouse: Warehouse) -> DataFrame:
    """Write the clean table and report the modelled stocks missing from it, with the reason for each."""
    _overwrite_table(warehouse.clean, data.clean, data)
    stored_df = warehouse.clean.read()
    missing_df = first_missing(
        data.stocks,
        no_sector=data.sectors,
        no_sector_prices=data.sectors.join(
            data.funds.select("sector").distinct(), "sector", "left_semi"
        ),
        no_day_shared_with_benchmarks=stored_df,
    )
    warehouse.write_report("stocks_without_features", missing_df)
    return stored_df


def ingest_news(data: Datasets, warehouse: Warehouse) -> DataFrame:
    """Write the modelled stocks' news, quarantine unusable responses and report the stocks without news."""
    run_concurrently(
        warehouse.spark,
        lambda: _overwrite_table(warehouse.news, data.news, data),
        lambda: warehouse.unusable_responses.write(
            news.unusable_responses(data.landing.read("news_responses"))
        ),
    )
    stored_df = warehouse.news.read()
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.news_origins.write(news.resolve_news_origins(stored_df)),
        lambda: warehouse.write_report(
            "stocks_without_news", first_missing(data.stocks, no_news=stored_df)
        ),
    )
    return stored_df.select(*NEWS.names)


def score_articles(data: Datasets, warehouse: Warehouse) -> DataFrame:
    """Write each article's sentiment score and report the articles that the classifier failed to score."""
    _overwrite_table(warehouse.article_scores, data.score(data.news), data)
    stored_df = warehouse.article_scores.read()
    warehouse.write_report(
        "unscored_articles",
        stored_df.filter("failed").select("symbol", "date", "scored_text"),
    )
    return stored_df.drop("failed")


def build_daily_sentiment(data: Datasets, warehouse: Warehouse) -> DataFrame:
    """Score each article once, write the daily totals and report the days with classifier failures."""
    _overwrite_table(
        warehouse.daily_sentiment, data.scored_days(by=sentiment.DAY_ORIGIN_KEY), data
    )
    stored_df = warehouse.daily_sentiment.read()
    warehouse.write_report(UNSCORED_REPORT, sentiment.find_unscored_days(stored_df))
    return sentiment.daily_sentiment(stored_df).drop("failed_count", "origin")


def build_processed(
    data: Datasets, warehouse: Warehouse, force: bool = False
) -> DataFrame:
    """Append missing stocks to the processed table, or rebuild it with ``force``, and report skipped stocks."""

    def build_labels(subset: Datasets) -> DataFrame:
        return training_tables.build_sentiment_labels(
            subset.clean_with_sentiment, subset.stocks_with_news, subset.settings
        )

    stored_df = refresh_missing(
        warehouse.processed, build_labels, data, warehouse, force
    )
    skipped_df = first_missing(
        data.stocks, no_news=data.stocks_with_news, no_prices=stored_df
    )
    warehouse.write_report("stocks_without_labels", skipped_df)
    return stored_df


def cache_features(
    data: Datasets, warehouse: Warehouse, force: bool = False
) -> DataFrame:
    """Append missing stocks to the per-symbol feature cache, or rebuild it with ``force``."""
    return refresh_missing(
        warehouse.feature_cache, lambda subset: subset.features, data, warehouse, force
    )


def build_master(
    data: Datasets, warehouse: Warehouse, force: bool = False
) -> DataFrame:
    """Update the per-symbol feature cache and overwrite the master table from it, reassigning symbol IDs."""
    features = cache_features(data, warehouse, force)
    symbol_ids = training_tables.symbol_ids(features)
    skipped_df = first_missing(data.stocks, under_two_clean_rows=symbol_ids.rows)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.master.write(
            training_tables.encode_symbols(features, symbol_ids), in_place=True
        ),
        lambda: warehouse.symbol_ids.write(symbol_ids.rows),
        lambda: warehouse.write_report("master_size", table_summary(features)),
        lambda: warehouse.write_report("stocks_not_in_master", skipped_df),
    )
    return warehouse.master.read()


def build_price_chart(data: Datasets, warehouse: Warehouse) -> DataFrame:
    """Write the source table for the price charts."""
    _overwrite_table(warehouse.price_chart, charts.price_chart_table(data.clean), data)
    return warehouse.price_chart.read()


def refresh_missing(
    cache: StoredTable,
    compute: Callable[[Datasets], DataFrame],
    data: Datasets,
    warehouse: Warehouse,
    force: bool,
) -> DataFrame:
    """Compute and append only the symbols missing from ``cache``, and return the full table.

    Cached rows are kept even if stale, unless ``force`` overwrites the cache. An interrupted write
    is never committed, so its symbols count as missing. If the computation scores articles, the
    days with classifier failures are reported.
    """
    if force or not cache.exists():
        _overwrite_table(cache, compute(data), data)
    else:
        data = data.without(cache.read())
        cache.append(compute(data))
    if data.scoring_can_fail:
        warehouse.write_report(
            UNSCORED_REPORT, sentiment.find_unscored_days(data.sentiment_totals)
        )
    return cache.read()


def _store_bars(table: StoredTable, data: Datasets) -> None:
    """Overwrite the bars. If ``settings.symbols`` is set, replace those symbols and upsert new or corrected fund bars."""
    if data.settings.symbols is None:
        _overwrite_table(table, data.bars, data)
        return
    bars_df = checkpoint(data.bars)
    is_selected = col("symbol").isin(*data.settings.symbols)
    _overwrite_table(table, bars_df.filter(is_selected), data)
    funds_df = bars_df.filter(~is_selected)
    stored_df = table.read_symbols(funds_df.select("symbol").distinct())
    updates_df = checkpoint(
        bars.deduplicate_bars(stored_df.unionByName(funds_df)).subtract(stored_df)
    )
    if not updates_df.isEmpty():
        table.upsert(updates_df)


def _overwrite_table(table: StoredTable, df: DataFrame, data: Datasets) -> None:
    """Overwrite only ``settings.symbols`` if set; otherwise overwrite the whole table and record its landing cutoff."""
    if data.settings.symbols is None:
        cutoff = data.landing.landed_before
        table.write(
            df, notes={"landed_before": cutoff and cutoff.isoformat()}, in_place=True
        )
    else:
        table.replace_symbols(df, data.settings.symbols)
