"""Queries that evaluate archived predictions from external models."""

from pyspark.sql import DataFrame, SparkSession

from tickertone.models.logistic import fit_platt_scaling
from tickertone.operators import metrics
from tickertone.operators.folds import filter_labelled
from tickertone.operators.series import DAILY
from tickertone.plans.inputs import read_current_predictions

PER_MODEL = ("model_name",)


def prediction_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy and per-class precision, recall and F1, with macro and weighted averages."""
    return metrics.classification_report(
        _read_labelled_predictions(spark, data_dir), PER_MODEL
    ).drop("predicted_down", "predicted_up")


def prediction_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full confusion matrix per model and instrument."""
    return metrics.confusion_counts(
        _read_labelled_predictions(spark, data_dir), [*PER_MODEL, "symbol"]
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's errors across decision thresholds for Up, to evaluate alternatives to 0.5."""
    return metrics.errors_by_threshold(
        _read_labelled_predictions(spark, data_dir), PER_MODEL
    )


def probability_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's log loss, Brier score and exact ROC AUC."""
    return metrics.probability_scores(
        _read_labelled_predictions(spark, data_dir), PER_MODEL
    )


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probabilities with the observed Up rate in ten bins per model."""
    return metrics.calibration_bins(
        _read_labelled_predictions(spark, data_dir), PER_MODEL
    )


def calibrate_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Platt scaling to calibrate each model's over- or underconfident probabilities."""
    return fit_platt_scaling(_read_labelled_predictions(spark, data_dir))


def accuracy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy by instrument and year, with all subtotals and an always-Up baseline."""
    return metrics.accuracy_with_subtotals(
        _read_labelled_predictions(spark, data_dir), PER_MODEL
    )


def paired_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of models with McNemar's statistic on the instrument-days that both predicted."""
    return metrics.compare_model_pairs(
        _read_labelled_predictions(spark, data_dir), DAILY.columns
    )


def bootstrap_accuracy_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for each model's accuracy by resampling whole days."""
    return metrics.bootstrap_accuracy(
        _read_labelled_predictions(spark, data_dir), PER_MODEL
    )


def _read_labelled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_labelled(read_current_predictions(spark, data_dir))
