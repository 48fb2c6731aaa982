"""Queries that train direction models and report their out-of-sample performance."""

from pyspark.sql import DataFrame, SparkSession

from tickertone.jobs import training
from tickertone.jobs.features import build_and_train
from tickertone.jobs.scoring import score_file
from tickertone.models.boosting import VALIDATION_SETTINGS
from tickertone.models.fitting import FitSpec, fit_models
from tickertone.models.logistic import fit_linear_direction_weights
from tickertone.models.store import save_model
from tickertone.models.validation import (
    compare_feature_sets,
    compute_permutation_importance,
)
from tickertone.operators.backtest import equity_curves
from tickertone.operators.folds import filter_labelled, plan_folds, with_fold_roles
from tickertone.operators.label_weights import with_uniqueness
from tickertone.operators.latest import get_latest_rows
from tickertone.operators.series import DAILY
from tickertone.plans.inputs import export_csv, load_lexicon, load_saved_model
from tickertone.schemas import (
    FEATURES,
    PREDICTION,
    SENTIMENT_FEATURES,
    TECHNICAL_FEATURES,
)
from tickertone.sources.tables import read_table, table_path
from tickertone.sources.workspace import new_staging_path, scratch_folder


def build_features_and_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main pipeline: write features from news files and bars, report walk-forward results and save a model."""
    output_dir = new_staging_path(spark, "main-run")
    price_path = table_path(data_dir, "price_bars")
    with scratch_folder(spark) as export_dir:
        news_path = export_csv(spark, data_dir, "news_days", export_dir)
        scorer = load_lexicon(spark, data_dir)
        return build_and_train(
            spark,
            news_path,
            price_path,
            scorer,
            f"{output_dir}/features",
            f"{output_dir}/model",
        )


def train_direction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report walk-forward validation metrics per fold and class for a feature file, then refit and save the model."""
    with scratch_folder(spark) as export_dir:
        feature_path = export_csv(spark, data_dir, "feature_rows", export_dir)
        return training.train_from_file(
            spark, feature_path, new_staging_path(spark, "model")
        )


def train_with_early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the tree count by early stopping on a chronological train/validation/test split and save a model of that size."""
    return training.train_from_file_with_early_stopping(
        spark, table_path(data_dir, "feature_rows"), new_staging_path(spark, "model")
    )


def retrain_and_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the final model, then reload it in a separate job to score every feature row."""
    output_dir = new_staging_path(spark, "retrained")
    training.refit(_read_feature_rows(spark, data_dir), f"{output_dir}/model")
    predictions_df = score_file(
        spark,
        f"{output_dir}/model",
        table_path(data_dir, "feature_rows"),
        f"{output_dir}/predictions",
    )
    return predictions_df.select("row_id", *DAILY.columns, "label", *PREDICTION)


def walk_forward_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled rows to train or test in five expanding-window folds with no look-ahead."""
    labelled_df = filter_labelled(_read_feature_rows(spark, data_dir))
    return with_fold_roles(labelled_df, plan_folds(labelled_df)).select(
        "fold", "row_id", *DAILY.columns, "fold_role"
    )


def walk_forward_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write out-of-sample predictions, scoring each block of dates with a model trained on earlier dates only."""
    return _write_out_of_fold_predictions(spark, data_dir).select(
        "row_id", "fold", *DAILY.columns, "label", *PREDICTION
    )


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equity curves with walk-forward retraining, so every day is traded out of sample."""
    curves = equity_curves(
        get_latest_rows(
            _write_out_of_fold_predictions(spark, data_dir), DAILY.columns, "row_id"
        ),
        DAILY,
    )
    return curves.select(
        *DAILY.columns,
        "fold",
        "label",
        "pred_label",
        "return_next",
        "strat_cum",
        "bh_cum",
    )


def purged_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's role in five purged and embargoed folds that train on dates before and after the test period."""
    tables = training.cross_validate_file(
        spark, table_path(data_dir, "feature_rows"), new_staging_path(spark, "folds")
    )
    return tables["roles"].select(
        "fold", "row_id", *DAILY.columns, "label", "label_end", "fold_role", "pred_prob"
    )


def label_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each labelled row's sample weight as its average label uniqueness over a five-date horizon."""
    weighted_df = with_uniqueness(_read_feature_rows(spark, data_dir), horizon=5)
    return weighted_df.select("row_id", *DAILY.columns, "open_labels", "uniqueness")


def combinatorial_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute final equity per symbol on four out-of-sample paths, using ten purged folds with two test blocks each."""
    return training.backtest_paths(
        spark, table_path(data_dir, "feature_rows"), new_staging_path(spark, "paths")
    )["backtest"]


def tune_direction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search depth (2, 4) and tree count (50, 100) with walk-forward validation and save the best model."""
    return training.tune_hyperparameters(
        _read_feature_rows(spark, data_dir), new_staging_path(spark, "tuned-model")
    )


def promote_retrained_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain, and replace the serving copy of the saved model only if the new model outperforms it on the latest dates."""
    serving_path = new_staging_path(spark, "serving-model")
    save_model(spark, load_saved_model(spark, data_dir), serving_path)
    return training.promote_if_better(_read_feature_rows(spark, data_dir), serving_path)


def sentiment_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare models trained on sentiment, technical and combined features on the last walk-forward fold."""
    labelled_df = filter_labelled(_read_feature_rows(spark, data_dir))
    feature_sets = {
        "sentiment": SENTIMENT_FEATURES,
        "technical": TECHNICAL_FEATURES,
        "both": FEATURES,
    }
    return compare_feature_sets(labelled_df, plan_folds(labelled_df)[-1], feature_sets)


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on the last walk-forward fold and rank features by the increase in test loss when each is permuted."""
    labelled_df = filter_labelled(_read_feature_rows(spark, data_dir))
    fold = plan_folds(labelled_df)[-1]
    (model,) = fit_models(
        labelled_df.filter(fold.trains), [FitSpec(VALIDATION_SETTINGS)]
    )
    return compute_permutation_importance(labelled_df.filter(fold.tests), model)


def per_symbol_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save one model per symbol, and use it to score that symbol's latest dates."""
    predictions_df = training.train_per_symbol(
        _read_feature_rows(spark, data_dir), new_staging_path(spark, "symbol-models")
    )
    return predictions_df.select(
        "row_id", *DAILY.columns, "label", "train_rows", *PREDICTION
    )


def logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression baseline for direction to convergence and return each feature's coefficient."""
    return fit_linear_direction_weights(
        filter_labelled(_read_feature_rows(spark, data_dir))
    )


def mllib_tree_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare exact binning and learned missing-value split directions with a saved and reloaded Spark ML baseline."""
    return training.compare_with_mllib(
        _read_feature_rows(spark, data_dir), new_staging_path(spark, "mllib-pipeline")
    )


def _read_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feature_rows").select(
        "row_id", *DAILY.columns, "label", *FEATURES
    )


def _write_out_of_fold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.write_out_of_fold(
        _read_feature_rows(spark, data_dir), new_staging_path(spark, "out-of-fold")
    )
