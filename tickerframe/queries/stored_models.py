"""Queries that score, evaluate and explain the models in the ``model_trees`` landing table."""

from pyspark.sql import DataFrame, SparkSession

from tickerframe.functions.signals import predicted_class
from tickerframe.functions.stats import sigmoid
from tickerframe.models import scoring, shapley
from tickerframe.models.forest import Forest, read_forest, read_forests
from tickerframe.operators import metrics
from tickerframe.plans import modelling
from tickerframe.plans.datasets import Datasets
from tickerframe.schemas import MODEL_FEATURES
from tickerframe.sources.landing import Landing
from tickerframe.sources.warehouse import Warehouse


def _load_all_models(datasets: Datasets) -> dict[str, Forest]:
    return read_forests(datasets.landing.read("model_trees"))


def _load_tuned_model(datasets: Datasets) -> Forest:
    return read_forest(datasets.landing.read("model_trees"), "tuned")


def _predict_test_rows(datasets: Datasets) -> DataFrame:
    forests = _load_all_models(datasets)
    return scoring.predict(datasets.matrix().test, forests)


def _get_rows_to_explain(datasets: Datasets) -> DataFrame:
    return datasets.matrix().test.drop("label", "split")


def predict_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with each model, then store and return the log-odds, probability and predicted class."""
    predictions_table = Warehouse.fresh(spark).predictions("stored_models")
    predictions_table.write(_predict_test_rows(Datasets.open(spark, data_dir)))
    return predictions_table.read()


def next_day_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use the tuned model to forecast each stock's direction on the trading day after its latest bar."""
    datasets = Datasets.open(spark, data_dir)
    return modelling.forecast_next_day(
        datasets.features, Warehouse.fresh(spark), _load_tuned_model(datasets)
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision, recall, F1 and support on the test set."""
    return metrics.classification_report(
        _predict_test_rows(Datasets.open(spark, data_dir))
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's test accuracy with two rule-based baselines and a random baseline."""
    datasets = Datasets.open(spark, data_dir)
    prediction_cols = {
        name: predicted_class(sigmoid(scoring.log_odds(forest)))
        for name, forest in _load_all_models(datasets).items()
    }
    return metrics.compare_with_rules(datasets.matrix().test, prediction_cols)


def accuracy_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix counts by stock, sector and month."""
    datasets = Datasets.open(spark, data_dir)
    return metrics.accuracy_breakdown(_predict_test_rows(datasets), datasets.sectors)


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each model's calibration as the observed rate of price rises in each of ten probability bins."""
    return metrics.calibration(_predict_test_rows(Datasets.open(spark, data_dir)))


def signal_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each stock's return on the test days that a model predicts a rise with its return on all test days."""
    datasets = Datasets.open(spark, data_dir)
    test_df = datasets.matrix((*MODEL_FEATURES, "daily_return")).test
    return metrics.signal_returns(scoring.predict(test_df, _load_all_models(datasets)))


def boosting_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's log loss and accuracy by boosting round, to help choose the number of trees."""
    datasets = Datasets.open(spark, data_dir)
    return scoring.compute_boosting_curve(
        datasets.matrix().rows, _load_all_models(datasets)
    )


def tree_node_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's position in its tree and statistics on the test rows that reach it."""
    datasets = Datasets.open(spark, data_dir)
    return scoring.compute_node_stats(
        datasets.matrix().test, _load_all_models(datasets)
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each model's features by mean split gain."""
    return scoring.compute_feature_importance(
        Landing(spark, data_dir).read("model_trees")
    ).drop("total_gain")


def shap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each test prediction of the tuned model into a base value and eight SHAP values."""
    datasets = Datasets.open(spark, data_dir)
    return shapley.shap_values(
        _get_rows_to_explain(datasets), _load_tuned_model(datasets)
    )


def shap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by mean absolute SHAP value and report the direction of each feature's effect."""
    return shapley.shap_summary(shap_values(spark, data_dir))


def shap_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a SHAP waterfall from the base value to the model output for each test prediction."""
    datasets = Datasets.open(spark, data_dir)
    return shapley.shap_waterfall(
        _get_rows_to_explain(datasets), _load_tuned_model(datasets)
    )


def shap_plot_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute SHAP values for a random sample of 1,000 test rows, small enough for a beeswarm plot."""
    datasets = Datasets.open(spark, data_dir)
    return shapley.shap_values(
        shapley.sample_rows(_get_rows_to_explain(datasets)), _load_tuned_model(datasets)
    ).drop("base_value")
