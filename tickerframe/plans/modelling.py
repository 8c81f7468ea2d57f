"""Jobs for model training, scoring and evaluation."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, trunc

from tickerframe.models import linear, scoring, shapley, tuning
from tickerframe.models.boosting import Fit, fit_forests
from tickerframe.models.forest import Forest
from tickerframe.models.per_symbol import predict_per_symbol
from tickerframe.models.store import ModelStore
from tickerframe.models.tree_settings import BASELINE, TUNED, TreeSettings
from tickerframe.operators import metrics, splits, training_tables
from tickerframe.operators.frames import create_local_dataframe
from tickerframe.operators.splits import SYMBOL_ORDER, TEST, TIME_ORDER, TRAIN
from tickerframe.operators.status import first_missing
from tickerframe.plans.datasets import Datasets
from tickerframe.schemas import MODEL_FEATURES, SYMBOL_IDS
from tickerframe.settings import DEFAULTS
from tickerframe.sources.table_files import read_master_csv
from tickerframe.sources.warehouse import Warehouse

TRAIN_FILTER = f"split = '{TRAIN}'"

SENTIMENT_FEATURE = "sentiment_score_lag1"
FEATURE_SETS = {
    "all": MODEL_FEATURES,
    "no_sentiment": tuple(name for name in MODEL_FEATURES if name != SENTIMENT_FEATURE),
    "sentiment_only": (SENTIMENT_FEATURE,),
}


def fit_and_store(
    df: DataFrame, fits: Mapping[str, Fit], warehouse: Warehouse, job: str
) -> ModelStore:
    """Fit the models and save them under the job name."""
    store = ModelStore(warehouse, job)
    symbol_ids = (
        df.select(*SYMBOL_IDS.names).distinct() if "symbol_id" in df.columns else None
    )
    store.save(fit_forests(df, fits), fits, symbol_ids)
    return store


def load_tuned_settings(warehouse: Warehouse) -> TreeSettings:
    """Return the best hyperparameters from the stored grid search, or ``TUNED`` if none has been run."""
    return (
        tuning.best_settings(warehouse.grid_results.read())
        if warehouse.grid_results.exists()
        else TUNED
    )


def get_baseline_and_tuned_fits(warehouse: Warehouse) -> dict[str, Fit]:
    """Return the training configurations for the baseline and tuned models."""
    return {
        "baseline": Fit(TRAIN_FILTER, BASELINE),
        "tuned": Fit(TRAIN_FILTER, load_tuned_settings(warehouse)),
    }


def store_predictions(
    predictions: DataFrame, warehouse: Warehouse, job: str
) -> DataFrame:
    """Write a job's predictions, report each model's accuracy, and return the stored rows."""
    table = warehouse.predictions(job)
    table.write(predictions)
    stored_df = table.read()
    warehouse.write_report(f"{job}_accuracy", metrics.accuracy(stored_df))
    return stored_df


def train_direction_models(
    data: Datasets, warehouse: Warehouse, fits: Mapping[str, Fit] | None = None
) -> DataFrame:
    """Fit the baseline and tuned classifiers, score the test set, and store the models, predictions and reports."""
    return _fit_and_report(
        data.matrix(),
        warehouse,
        "direction_model",
        fits or get_baseline_and_tuned_fits(warehouse),
    )


def train_from_csv(
    path: str, warehouse: Warehouse, train_share: float = DEFAULTS.train_share
) -> DataFrame:
    """Train both direction models on a master CSV, dropping incomplete rows, and score all remaining rows with each."""
    job = "csv_model"
    master_csv = read_master_csv(warehouse.spark, path)
    warehouse.write_report(
        f"{job}_dropped",
        create_local_dataframe(
            warehouse.spark, [(master_csv.dropped,)], "row_count bigint"
        ),
    )
    matrix = splits.split_by_time(master_csv.rows, train_share)
    _fit_and_report(matrix, warehouse, job, get_baseline_and_tuned_fits(warehouse))
    return scoring.predict(matrix.rows, ModelStore(warehouse, job).load())


def _fit_and_report(
    matrix: splits.TimeSplit, warehouse: Warehouse, job: str, fits: Mapping[str, Fit]
) -> DataFrame:
    warehouse.write_report(
        f"{job}_sizes", matrix.rows.groupBy("split").agg(count("*").alias("row_count"))
    )
    store = fit_and_store(matrix.rows, fits, warehouse, job)
    warehouse.write_report(
        f"{job}_importance", scoring.compute_feature_importance(store.nodes())
    )
    predictions = store_predictions(
        scoring.predict(matrix.test, store.load()), warehouse, job
    )
    warehouse.write_report(f"{job}_classes", metrics.classification_report(predictions))
    return predictions


def train_classifier(
    data: Datasets,
    warehouse: Warehouse,
    settings: TreeSettings = BASELINE,
    features: Sequence[str] = MODEL_FEATURES,
) -> DataFrame:
    """Fit and save one classifier, then score the training and test sets with the reloaded model."""
    df = data.matrix(features).rows
    fits = {"baseline": Fit(TRAIN_FILTER, settings, tuple(features))}
    return scoring.predict(df, fit_and_store(df, fits, warehouse, "classifier").load())


def run_grid_search(
    data: Datasets,
    warehouse: Warehouse,
    grid: tuning.Grid = tuning.DEFAULT_GRID,
    num_folds: int = splits.NUM_FOLDS,
) -> DataFrame:
    """Cross-validate the grid on expanding-window folds, store the results, and refit and save the best model."""
    matrix = data.matrix()
    combinations = tuning.parameter_grid(grid)
    warehouse.write_report(
        "grid_search_folds", tuning.fold_accuracies(matrix, combinations, num_folds)
    )
    warehouse.grid_results.write(
        tuning.grid_results(warehouse.read_report("grid_search_folds"), combinations)
    )
    fit_and_store(
        matrix.rows,
        {"tuned": Fit(TRAIN_FILTER, load_tuned_settings(warehouse))},
        warehouse,
        "grid_search",
    )
    return warehouse.grid_results.read()


def explain_fitted_model(
    data: Datasets, warehouse: Warehouse, settings: TreeSettings | None = None
) -> DataFrame:
    """Fit the tuned classifier, store the SHAP values of its test predictions and rank the features."""
    job, matrix = "explained_model", data.matrix()
    fit = Fit(TRAIN_FILTER, settings or load_tuned_settings(warehouse))
    forests = fit_and_store(matrix.rows, {"tuned": fit}, warehouse, job).load()
    table = warehouse.shap_values
    if forest := forests.get("tuned"):
        table.write(
            shapley.shap_values(
                matrix.test.withColumn("log_odds", scoring.log_odds(forest)), forest
            )
        )
    else:
        table.write(table.read_or_empty().limit(0))
    warehouse.write_report(f"{job}_summary", shapley.shap_summary(table.read()))
    return table.read()


def run_feature_group_ablation(
    data: Datasets,
    warehouse: Warehouse,
    feature_sets: Mapping[str, tuple[str, ...]] = FEATURE_SETS,
    settings: TreeSettings = BASELINE,
) -> DataFrame:
    """Fit one model per feature set and score the test set to measure each feature set's contribution."""
    job, matrix = "ablation", data.matrix()
    fits = {
        name: Fit(TRAIN_FILTER, settings, features)
        for name, features in feature_sets.items()
    }
    return store_predictions(
        scoring.predict(matrix.test, fit_forests(matrix.rows, fits)), warehouse, job
    )


def check_split_leakage(
    data: Datasets, warehouse: Warehouse, settings: TreeSettings = BASELINE
) -> DataFrame:
    """Evaluate time-ordered and symbol-ordered splits, and report how much symbol ordering inflates accuracy."""
    job = "leakage"
    split_df = splits.split_by_both_orderings(data.matrix())
    fits = {
        name: Fit(f"ordering = '{name}' AND {TRAIN_FILTER}", settings)
        for name in (TIME_ORDER, SYMBOL_ORDER)
    }
    test_df = split_df.filter(col("split") == TEST).withColumnRenamed(
        "ordering", "model"
    )
    predictions = store_predictions(
        scoring.predict_with_assigned_model(test_df, fit_forests(split_df, fits)),
        warehouse,
        job,
    )
    accuracies = (
        warehouse.read_report(f"{job}_accuracy")
        .groupBy()
        .pivot("model", list(fits))
        .max("accuracy")
    )
    warehouse.write_report(
        f"{job}_gap",
        accuracies.withColumn("difference", col(SYMBOL_ORDER) - col(TIME_ORDER)),
    )
    # Small enough to broadcast: at most two rows per calendar day.
    train_dates = (
        split_df.filter(TRAIN_FILTER)
        .selectExpr("ordering AS model", "date", "true AS date_in_training")
        .distinct()
    )
    return predictions.join(broadcast(train_dates), ["model", "date"], "left").fillna(
        False, "date_in_training"
    )


def run_walk_forward(
    data: Datasets, warehouse: Warehouse, settings: TreeSettings = BASELINE
) -> DataFrame:
    """Predict each test month with a model fitted on all prior days. Models are named by ``refit_date``."""
    job, matrix = "walk_forward", data.matrix()
    refit_dates: dict[date, date] = {}
    for day in matrix.timeline.dates:
        if day >= matrix.first_test_date:
            refit_dates.setdefault(day.replace(day=1), day)
    schedule_df = create_local_dataframe(
        warehouse.spark,
        (
            (str(day), month, day, matrix.timeline.before(day).size)
            for month, day in refit_dates.items()
        ),
        "model string, month date, refit_date date, train_rows bigint",
    ).hint("broadcast")
    fits = {
        str(day): Fit(f"date < DATE'{day}'", settings) for day in refit_dates.values()
    }
    forests = fit_and_store(matrix.rows, fits, warehouse, job).load()
    test_df = matrix.test.withColumn("month", trunc("date", "month")).join(
        schedule_df, "month"
    )
    return store_predictions(
        scoring.predict_with_assigned_model(test_df, forests), warehouse, job
    ).join(schedule_df, "model")


def train_per_symbol_models(
    data: Datasets, warehouse: Warehouse, settings: TreeSettings = BASELINE
) -> DataFrame:
    """Fit one model per stock, score its test rows, and report the stocks that lack training or test rows."""
    matrix = data.matrix()
    skipped_df = first_missing(
        data.stocks, no_training_rows=matrix.train, no_test_rows=matrix.test
    )
    warehouse.write_report("stocks_without_model", skipped_df)
    return predict_per_symbol(matrix.rows, settings)


def train_logistic_baseline(data: Datasets, warehouse: Warehouse) -> DataFrame:
    """Predict direction on the test set with logistic regression, and report its coefficients and metrics."""
    job = "logistic"
    matrix = data.matrix(linear.LINEAR_FEATURES)
    model = linear.fit_logistic(matrix.train)
    _report_coefficients(model, warehouse, job)
    scored_df = scoring.with_prediction(
        matrix.test.withColumns({"model": lit(job), "log_odds": model.output()})
    )
    predictions = store_predictions(scored_df, warehouse, job)
    warehouse.write_report(f"{job}_classes", metrics.classification_report(predictions))
    return predictions


def train_linear_baseline(data: Datasets, warehouse: Warehouse) -> DataFrame:
    """Regress the daily return on the lagged features, store the test predictions and return the error metrics."""
    matrix = data.matrix((*linear.LINEAR_FEATURES, "daily_return"))
    model = linear.fit_linear(matrix.train, "daily_return")
    _report_coefficients(model, warehouse, "linear")
    predictions = matrix.rows.withColumn("predicted_return", model.output())
    warehouse.predicted_returns.write(predictions.filter(col("split") == TEST))
    return metrics.regression_errors(predictions, "daily_return", "predicted_return")


def _report_coefficients(
    model: linear.LinearModel, warehouse: Warehouse, job: str
) -> None:
    terms = {"intercept": model.intercept, **model.coefficients}
    rows = ((term, value, model.converged) for term, value in terms.items())
    report_df = create_local_dataframe(
        warehouse.spark, rows, "term string, coefficient double, converged boolean"
    )
    warehouse.write_report(f"{job}_coefficients", report_df)


def forecast_next_day(
    features: DataFrame,
    warehouse: Warehouse,
    forest: Forest,
    symbol_ids: DataFrame | None = None,
) -> DataFrame:
    """Forecast the day after each stock's latest row, and upsert the results into the forecasts table.

    A forecast is flagged as ``stale`` if other stocks have more recent rows.
    """
    forecasts = scoring.forecast(
        training_tables.next_day_features(features), forest, symbol_ids
    )
    warehouse.forecasts.upsert(forecasts)
    latest_date = forecasts.agg(F.max("as_of_date")).scalar()
    return forecasts.withColumn("stale", col("as_of_date") < latest_date)


def refit_and_forecast(
    data: Datasets, warehouse: Warehouse, settings: TreeSettings = BASELINE
) -> DataFrame:
    """Fit on the full history with no holdout set, save the model, and forecast the next day."""
    store = fit_and_store(
        training_tables.with_label(data.master),
        {"live": Fit("true", settings)},
        warehouse,
        "live",
    )
    if forest := store.load().get("live"):
        return forecast_next_day(data.master, warehouse, forest, store.symbol_ids())
    return warehouse.forecasts.read_or_empty().limit(0).withColumn("stale", lit(False))
