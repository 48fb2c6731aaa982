"""Queries that apply and explain the saved direction model."""

from pyspark.sql import DataFrame, SparkSession

from tickertone.jobs.scoring import evaluate_file, score_file
from tickertone.models.shapley import with_contributions
from tickertone.models.trees import staged_scores
from tickertone.operators.folds import filter_labelled
from tickertone.plans.inputs import export_csv, load_saved_model
from tickertone.sources.tables import read_table, repartition_if_needed, table_path
from tickertone.sources.workspace import new_staging_path, scratch_folder


def score_feature_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a feature file with the saved model, writing each row with its Up probability and predicted label."""
    with scratch_folder(spark) as export_dir:
        feature_path = export_csv(spark, data_dir, "feature_rows", export_dir)
        return score_file(
            spark,
            table_path(data_dir, "saved_trees"),
            feature_path,
            new_staging_path(spark, "predictions"),
        )


def evaluate_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's classification report and confusion matrix on a labelled feature file."""
    feature_path = export_csv(
        spark, data_dir, "feature_rows", new_staging_path(spark, "feature-export")
    )
    return evaluate_file(spark, table_path(data_dir, "saved_trees"), feature_path)


def loss_by_tree_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's accuracy and log loss after each tree to show where performance plateaus."""
    features = repartition_if_needed(
        read_table(spark, data_dir, "feature_rows"), "row_id"
    )
    return staged_scores(filter_labelled(features), load_saved_model(spark, data_dir))


def prediction_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each prediction's log odds into feature contributions using exact Shapley values."""
    features = repartition_if_needed(
        read_table(spark, data_dir, "feature_rows"), "row_id"
    )
    contributions = with_contributions(features, load_saved_model(spark, data_dir))
    return contributions.select("row_id", "feature", "contribution", "base_margin")
