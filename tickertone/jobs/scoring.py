"""Jobs that apply a saved direction model to a feature file."""

from pyspark.sql import DataFrame, SparkSession

from tickertone.jobs.inputs import read_features, read_sorted_features
from tickertone.models.store import load_model
from tickertone.models.trees import with_predictions
from tickertone.operators.folds import filter_labelled
from tickertone.operators.metrics import classification_report
from tickertone.sources.csv_files import get_source_headers, write_csv
from tickertone.sources.outputs import require_no_path_overlap


def score_file(
    spark: SparkSession,
    model_path: str,
    feature_path: str,
    output_path: str,
    sort_output: bool = False,
    decimals: int | None = None,
) -> DataFrame:
    """Add ``pred_prob`` and ``pred_label`` to every row and write the result as CSV, overwriting existing output.

    No label column is required, and the source headers are preserved. The output is sorted by symbol, date and load
    order if ``sort_output`` is set or the input is a single instrument without a ``symbol`` column. ``decimals`` rounds
    the model inputs without changing the feature values in the output.
    """
    require_no_path_overlap(spark, output_path, feature_path)
    model = load_model(spark, model_path)
    features_df = read_features(spark, feature_path, model.features)
    if sort_output or "symbol" not in features_df.columns:
        features_df = read_sorted_features(spark, feature_path, model.features)
    return write_csv(
        with_predictions(features_df, model, decimals),
        output_path,
        get_source_headers(features_df),
    )


def evaluate_file(spark: SparkSession, model_path: str, feature_path: str) -> DataFrame:
    """Return the model's classification report and confusion matrix for the file's labelled rows."""
    model = load_model(spark, model_path)
    features_df = read_features(spark, feature_path, ["label", *model.features])
    return classification_report(with_predictions(filter_labelled(features_df), model))
