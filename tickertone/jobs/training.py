"""Jobs that train and save direction models. Rows without a label of 0 or 1 are excluded."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.concurrency import run_concurrently
from tickertone.functions.aggregates import fraction_where
from tickertone.functions.numeric import log_loss
from tickertone.jobs.inputs import read_features
from tickertone.models.boosting import (
    FINAL_SETTINGS,
    VALIDATION_SETTINGS,
    BoostingSettings,
)
from tickertone.models.fitting import FitSpec, fit_models
from tickertone.models.mllib_baseline import fit_pipeline, with_pipeline_predictions
from tickertone.models.per_symbol import (
    fit_per_symbol,
    with_holdout,
    with_per_symbol_predictions,
)
from tickertone.models.store import load_model, save_model
from tickertone.models.trees import with_predictions
from tickertone.models.validation import (
    choose_model,
    early_stopping_curve,
    build_fold_fit_specs,
    compare_models,
    out_of_fold_predictions,
    path_predictions,
    purged_predictions,
)
from tickertone.operators.backtest import compute_final_equity
from tickertone.operators.combined_folds import (
    TEST_BLOCKS_PER_FOLD,
    build_combinatorial_folds,
    get_latest_path_signals,
)
from tickertone.operators.folds import filter_labelled, plan_folds, with_fold_metadata
from tickertone.operators.label_weights import with_uniqueness
from tickertone.operators.metrics import classification_report, is_correct
from tickertone.operators.purged_folds import (
    EMBARGO_DATES,
    TEST,
    plan_purged_folds,
    with_label_ends,
)
from tickertone.operators.series import DAILY, Series
from tickertone.schemas import FEATURES, PREDICTION, double_fields
from tickertone.sources.csv_files import write_csv
from tickertone.sources.outputs import require_no_path_overlap
from tickertone.sources.releases import Release, ReleaseStore
from tickertone.sources.tables import create_local_dataframe, write_table
from tickertone.sources.workspace import cached, materialize, staged

TRAINING_COLUMNS = ("trade_date", "label", *FEATURES)
REPORT_FOLDER = "validation_report"
CURVE_FOLDER = "stopping_curve"


def validate_and_train(
    features_df: DataFrame,
    model_path: str,
    validation_settings: BoostingSettings = VALIDATION_SETTINGS,
    final_settings: BoostingSettings = FINAL_SETTINGS,
) -> DataFrame:
    """Run walk-forward validation, save a model fitted on all rows, and return metrics per fold and class.

    The report is also written as CSV in the model directory.
    """
    with cached(filter_labelled(features_df).select(*TRAINING_COLUMNS)) as labelled_df:
        folds = plan_folds(labelled_df)
        final_model, *fold_models = fit_models(
            labelled_df,
            [
                FitSpec(final_settings),
                *build_fold_fit_specs(folds, validation_settings),
            ],
        )
        save_model(features_df.sparkSession, final_model, model_path)
        report_df = with_fold_metadata(
            classification_report(
                out_of_fold_predictions(labelled_df, folds, fold_models), ["fold"]
            ),
            folds,
        )
        columns = [
            "test_start",
            "test_end",
            "train_rows",
            "support",
            "precision",
            "recall",
            "f1",
            "accuracy",
        ]
        return write_csv(
            report_df.select("fold", "class_name", *columns),
            f"{model_path}/{REPORT_FOLDER}",
        )


def train_from_file(
    spark: SparkSession, feature_path: str, model_path: str
) -> DataFrame:
    """Run ``validate_and_train`` on a feature file."""
    return validate_and_train(
        read_features(spark, feature_path, TRAINING_COLUMNS), model_path
    )


def train_from_file_with_early_stopping(
    spark: SparkSession,
    feature_path: str,
    model_path: str,
    settings: BoostingSettings = FINAL_SETTINGS,
) -> DataFrame:
    """Select the tree count by early stopping, refit on all rows, save the model, and return the learning curve.

    The last block of dates is the test set, the preceding block is the validation set for early stopping, and all
    earlier dates form the training set. ``settings.trees`` caps the tree count. The curve is also written as CSV in the
    model directory.
    """
    features_df = read_features(spark, feature_path, TRAINING_COLUMNS)
    with cached(filter_labelled(features_df).select(*TRAINING_COLUMNS)) as labelled_df:
        *_, validation_fold, test_fold = plan_folds(labelled_df)
        with staged(
            early_stopping_curve(labelled_df, validation_fold, test_fold, settings)
        ) as curve_df:
            refit(labelled_df, model_path, replace(settings, trees=curve_df.count()))
            return write_csv(
                curve_df.orderBy("tree_count"), f"{model_path}/{CURVE_FOLDER}"
            )


def cross_validate_file(
    spark: SparkSession,
    feature_path: str,
    output_path: str,
    horizon: int = 1,
    embargo: int = EMBARGO_DATES,
    settings: BoostingSettings = VALIDATION_SETTINGS,
    weigh_overlap: bool = False,
) -> Release:
    """Run purged cross-validation for labels that look ``horizon`` dates ahead and publish a two-table release.

    ``roles`` contains each labelled row's role in each fold, with the probability of Up for test rows. ``report``
    contains accuracy per fold, and precision, recall and F1 per fold and class. With ``weigh_overlap``, label
    ``uniqueness`` is used as the training sample weight and included in ``roles``; report metrics remain unweighted.
    """
    require_no_path_overlap(spark, output_path, feature_path)
    features_df = read_features(spark, feature_path, TRAINING_COLUMNS)
    id_columns = [name for name in ("row_id", "symbol") if name in features_df.columns]
    series = DAILY if "symbol" in id_columns else Series((), DAILY.time)
    store = ReleaseStore(spark, output_path)
    samples_df = with_label_ends(
        features_df.select(*id_columns, *TRAINING_COLUMNS), series, horizon
    )
    sample_weight = None
    if weigh_overlap:
        samples_df = with_uniqueness(samples_df, series, horizon)
        sample_weight = F.col("uniqueness")
    with staged(filter_labelled(samples_df)) as labelled_df:
        folds = plan_purged_folds(labelled_df, embargo=embargo)
        roles_df, draft = (
            purged_predictions(labelled_df, folds, settings, sample_weight),
            store.draft(),
        )
        roles_df = draft.write("roles", roles_df.drop(*FEATURES))
    draft.write(
        "report",
        classification_report(roles_df.filter(F.col("fold_role") == TEST), ["fold"]),
        as_csv=True,
    )
    return store.read(draft.publish())


def backtest_paths(
    spark: SparkSession,
    feature_path: str,
    output_path: str,
    horizon: int = 1,
    embargo: int = EMBARGO_DATES,
    together: int = TEST_BLOCKS_PER_FOLD,
    settings: BoostingSettings = VALIDATION_SETTINGS,
) -> Release:
    """Backtest every combinatorial purged cross-validation path and publish a three-table release.

    ``predictions`` contains each test row once per ``path_no``, ``report`` the classification report per path, and
    ``backtest`` the final equity per path and instrument. If a day has duplicate rows, the last one loaded is traded.
    Training data includes dates after the traded period, so the results measure stability, not achievable returns.
    """
    require_no_path_overlap(spark, output_path, feature_path)
    features_df = read_features(
        spark, feature_path, TRAINING_COLUMNS, load_number="row_id"
    )
    series = DAILY if "symbol" in features_df.columns else Series((), DAILY.time)
    samples_df = with_label_ends(
        features_df.select("row_id", *series.keys, *TRAINING_COLUMNS), series, horizon
    )
    store = ReleaseStore(spark, output_path)
    path_series = series.split_by("path_no")
    with staged(filter_labelled(samples_df)) as labelled_df:
        folds = build_combinatorial_folds(
            plan_purged_folds(labelled_df, embargo=embargo), together
        )
        draft = store.draft()
        columns = [
            "row_id",
            *path_series.columns,
            "fold",
            "label",
            "day_return",
            *PREDICTION,
        ]
        predictions_df = draft.write(
            "predictions",
            path_predictions(labelled_df, folds, settings).select(columns),
        )
    draft.write(
        "report", classification_report(predictions_df, ["path_no"]), as_csv=True
    )
    draft.write(
        "backtest",
        compute_final_equity(
            get_latest_path_signals(predictions_df, folds, series), path_series
        ),
    )
    return store.read(draft.publish())


def refit(
    features_df: DataFrame, model_path: str, settings: BoostingSettings = FINAL_SETTINGS
) -> None:
    """Fit a model on all rows without validation and overwrite the saved model."""
    (model,) = fit_models(filter_labelled(features_df), [FitSpec(settings)])
    save_model(features_df.sparkSession, model, model_path)


def write_out_of_fold(
    features_df: DataFrame,
    output_path: str,
    settings: BoostingSettings = VALIDATION_SETTINGS,
) -> DataFrame:
    """Write out-of-fold predictions, scoring each test row with a model trained only on earlier dates."""
    labelled_df = filter_labelled(features_df)
    folds = plan_folds(labelled_df)
    return write_table(
        out_of_fold_predictions(
            labelled_df,
            folds,
            fit_models(labelled_df, build_fold_fit_specs(folds, settings)),
        ),
        output_path,
    )


def tune_hyperparameters(
    features_df: DataFrame,
    model_path: str,
    depths: Sequence[int] = (2, 4),
    tree_counts: Sequence[int] = (50, 100),
) -> DataFrame:
    """Tune depth and tree count by walk-forward validation, save the refitted best model, and return all scores."""
    labelled_df = filter_labelled(features_df)
    report_df, best_model = choose_model(
        labelled_df, plan_folds(labelled_df), depths, tree_counts
    )
    save_model(features_df.sparkSession, best_model, model_path)
    return report_df


def promote_if_better(
    features_df: DataFrame, model_path: str, settings: BoostingSettings = FINAL_SETTINGS
) -> DataFrame:
    """Train a challenger and promote it only if it has lower log loss than the saved model on the latest dates."""
    spark = features_df.sparkSession
    labelled_df = filter_labelled(features_df)
    champion = load_model(spark, model_path)
    fold = plan_folds(labelled_df)[-1]
    (challenger,) = fit_models(labelled_df.filter(fold.trains), [FitSpec(settings)])
    metrics = compare_models(
        labelled_df.filter(fold.tests), {"saved": champion, "new": challenger}
    ).first()
    should_promote = metrics.new_log_loss < metrics.saved_log_loss
    if should_promote:
        save_model(spark, challenger, model_path)
    schema = {
        "train_rows": "bigint",
        "test_rows": "bigint",
        **double_fields(metrics.asDict()),
        "promoted": "boolean",
    }
    return create_local_dataframe(
        spark, [(fold.train_rows, fold.test_rows, *metrics, should_promote)], schema
    )


def compare_with_mllib(
    features_df: DataFrame,
    pipeline_path: str,
    settings: BoostingSettings = VALIDATION_SETTINGS,
) -> DataFrame:
    """Train and evaluate the binned model and a baseline MLlib pipeline on the last fold.

    The pipeline is saved to ``pipeline_path``, which must not already exist.
    """
    labelled_df = filter_labelled(features_df)
    fold = plan_folds(labelled_df)[-1]
    train_df = labelled_df.filter(fold.trains)
    test_df = labelled_df.filter(fold.tests)
    (model,), _ = run_concurrently(
        features_df.sparkSession,
        lambda: fit_models(train_df, [FitSpec(settings)]),
        lambda: fit_pipeline(train_df, settings).save(pipeline_path),
    )
    binned_df = with_predictions(test_df, model).withColumn("learner", F.lit("binned"))
    mllib_df = with_pipeline_predictions(
        test_df, PipelineModel.load(pipeline_path)
    ).withColumn("learner", F.lit("mllib"))
    metrics = [
        F.count("*").alias("test_rows"),
        fraction_where(is_correct()).alias("accuracy"),
        F.avg(log_loss()).alias("log_loss"),
    ]
    return binned_df.unionByName(mllib_df).groupBy("learner").agg(*metrics)


def train_per_symbol(
    features_df: DataFrame,
    model_path: str,
    settings: BoostingSettings = VALIDATION_SETTINGS,
) -> DataFrame:
    """Train and save a model per instrument, and return holdout predictions for the last sixth of its dates."""
    with staged(with_holdout(filter_labelled(features_df))) as labelled_df:
        fit_per_symbol(labelled_df.filter(~F.col("is_test")), model_path, settings)
        return materialize(
            with_per_symbol_predictions(
                labelled_df.filter("is_test").drop("is_test"), model_path
            ),
            "held-out",
        )
