"""Out-of-sample validation of direction models. Inputs must contain labelled rows only."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertone.functions.aggregates import fraction_where
from tickertone.functions.numeric import log_loss, up_label
from tickertone.models.boosting import (
    FINAL_SETTINGS,
    VALIDATION_SETTINGS,
    BoostingSettings,
)
from tickertone.models.fitting import EarlyStopping, FitSpec, fit_models
from tickertone.models.trees import (
    TreeModel,
    staged_scores,
    up_probability,
    up_probability_by,
    with_prediction_columns,
)
from tickertone.operators.combined_folds import (
    CombinatorialFold,
    explode_backtest_paths,
)
from tickertone.operators.folds import Fold, select_test_rows
from tickertone.operators.grids import explode_variants
from tickertone.operators.metrics import is_up
from tickertone.operators.purged_folds import TEST, PurgedFold, with_purged_roles
from tickertone.operators.running_totals import with_running_totals
from tickertone.schemas import FEATURES
from tickertone.sources.tables import create_local_dataframe

_CANDIDATE_REPORT_SCHEMA = {
    "max_depth": "int",
    "tree_count": "int",
    "test_rows": "bigint",
    "accuracy": "double",
    "log_loss": "double",
    "is_best": "boolean",
}


def is_prediction_correct(probability: Column | str) -> Column:
    return up_label(probability) == F.col("label")


def build_fold_fit_specs(
    folds: Sequence[Fold], settings: BoostingSettings = VALIDATION_SETTINGS
) -> list[FitSpec]:
    return [FitSpec(settings, where=fold.trains) for fold in folds]


def out_of_fold_predictions(
    df: DataFrame, folds: Sequence[Fold], models: Sequence[TreeModel]
) -> DataFrame:
    """Return each test row with its ``fold`` and the prediction of that fold's model."""
    return with_prediction_columns(
        select_test_rows(df, folds), _out_of_fold_probability(folds, models)
    )


def purged_predictions(
    df: DataFrame,
    folds: Sequence[PurgedFold],
    settings: BoostingSettings,
    weight: Column | None = None,
) -> DataFrame:
    """Fit a model per fold and return each row once per fold with its ``fold_role``. Only test rows get predictions."""
    models = fit_models(
        df, [FitSpec(settings, where=fold.trains, weight=weight) for fold in folds]
    )
    blocks = [fold.block for fold in folds]
    # A row is in at most one test set, so score it before replicating it across folds.
    test_fold = F.coalesce(*[F.when(block.tests, block.number) for block in blocks])
    scored_df = df.withColumn("fold", test_fold).withColumn(
        "pred_prob", _out_of_fold_probability(blocks, models)
    )
    roles_df = with_purged_roles(scored_df.drop("fold"), folds)
    return with_prediction_columns(
        roles_df, F.when(F.col("fold_role") == TEST, F.col("pred_prob"))
    )


def path_predictions(
    df: DataFrame, folds: Sequence[CombinatorialFold], settings: BoostingSettings
) -> DataFrame:
    """Return each test row once per backtest path, scored by a model fitted only on its fold's training rows."""
    models = fit_models(df, [FitSpec(settings, where=fold.trains) for fold in folds])
    models_by_fold = {fold.number: model for fold, model in zip(folds, models)}
    return with_prediction_columns(
        explode_backtest_paths(df, folds), up_probability_by("fold", models_by_fold)
    )


def early_stopping_curve(
    df: DataFrame, valid_fold: Fold, test_fold: Fold, settings: BoostingSettings
) -> DataFrame:
    """Fit a model on the training rows of ``valid_fold``, with early stopping on its test rows.

    Returns one row per retained tree with the validation loss and the accuracy on the later, held-out ``test_fold``.
    """
    (model,) = fit_models(
        df,
        [
            FitSpec(
                settings,
                where=valid_fold.trains,
                early_stop=EarlyStopping(valid_fold.tests),
            )
        ],
    )
    valid_scores_df, test_scores_df = (
        staged_scores(df.filter(fold.tests), model) for fold in (valid_fold, test_fold)
    )
    return (
        valid_scores_df.alias("valid")
        .join(test_scores_df.alias("test"), "tree_count")
        .selectExpr(
            "tree_count",
            f"{valid_fold.train_rows}L AS train_rows",
            "valid.row_count AS valid_rows",
            "test.row_count AS test_rows",
            "valid.log_loss AS valid_loss",
            "test.accuracy AS test_accuracy",
        )
    )


def choose_model(
    df: DataFrame,
    folds: Sequence[Fold],
    depths: Sequence[int],
    tree_counts: Sequence[int],
) -> tuple[DataFrame, TreeModel]:
    """Grid search over depth and tree count; return the report and the best candidate refitted on all rows.

    Selects the lowest log loss, breaking ties by fewer trees, then lower depth. A smaller ensemble is a prefix of
    a larger one, so each depth is fitted once per fold.
    """
    depth_settings = [
        replace(FINAL_SETTINGS, depth=depth, trees=max(tree_counts)) for depth in depths
    ]
    fitted_models = iter(
        fit_models(
            df,
            [
                spec
                for settings in depth_settings
                for spec in build_fold_fit_specs(folds, settings)
            ],
        )
    )
    candidates = []
    for depth in depths:
        fold_models = [next(fitted_models) for _ in folds]
        for tree_count in tree_counts:
            probability = _out_of_fold_probability(
                folds, [model.first_trees(tree_count) for model in fold_models]
            )
            candidates.append(
                {"max_depth": depth, "tree_count": tree_count, "pred_prob": probability}
            )

    scores = (
        select_test_rows(df, folds)
        .select("label", explode_variants(candidates))
        .groupBy("max_depth", "tree_count")
        .agg(
            F.count("*"),
            fraction_where(is_prediction_correct("pred_prob")),
            F.avg(log_loss()).alias("log_loss"),
        )
        .collect()
    )
    best = min(
        scores, key=lambda score: (score.log_loss, score.tree_count, score.max_depth)
    )
    report_df = create_local_dataframe(
        df.sparkSession,
        [(*score, score is best) for score in sorted(scores)],
        _CANDIDATE_REPORT_SCHEMA,
    )
    (best_model,) = fit_models(
        df,
        [FitSpec(replace(FINAL_SETTINGS, depth=best.max_depth, trees=best.tree_count))],
    )
    return report_df, best_model


def compare_models(df: DataFrame, models: Mapping[str, TreeModel]) -> DataFrame:
    """Return one row with ``<name>_accuracy`` and ``<name>_log_loss`` for each model, computed in a single scan."""
    scored_df = df.select(
        "label", *[up_probability(model).alias(name) for name, model in models.items()]
    )
    metrics = []
    for name in models:
        metrics.append(
            fraction_where(is_prediction_correct(name)).alias(f"{name}_accuracy")
        )
        metrics.append(F.avg(log_loss("label", name)).alias(f"{name}_log_loss"))
    return scored_df.agg(*metrics)


def compare_feature_sets(
    df: DataFrame,
    fold: Fold,
    feature_sets: Mapping[str, Sequence[str]],
    settings: BoostingSettings = VALIDATION_SETTINGS,
) -> DataFrame:
    """Fit one model per feature set and compare its test accuracy with the training set's majority-class baseline."""
    models = fit_models(
        df.filter(fold.trains),
        [FitSpec(settings, features) for features in feature_sets.values()],
    )
    majority_label = int(
        2 * df.filter(fold.trains & is_up()).count() >= fold.train_rows
    )
    variants = [
        {"feature_set": name, "pred_prob": up_probability(model)}
        for name, model in zip(feature_sets, models)
    ]
    return (
        df.filter(fold.tests)
        .select("label", explode_variants(variants))
        .groupBy("feature_set")
        .agg(
            F.lit(fold.train_rows).cast("bigint").alias("train_rows"),
            F.count("*").alias("test_rows"),
            F.count_if(is_prediction_correct("pred_prob")).alias("right_count"),
            fraction_where(is_prediction_correct("pred_prob")).alias("accuracy"),
            fraction_where(F.col("label") == majority_label).alias("majority_accuracy"),
        )
    )


def with_shuffled_features(
    df: DataFrame, features: Sequence[str] = FEATURES, seed: int = 42
) -> DataFrame:
    """Add a ``shuffled`` struct with the feature values from a uniform random permutation of all rows.

    The rows are ranked in two random orders and self-joined on rank.
    """

    def with_random_rank(input_df: DataFrame, order_seed: int) -> DataFrame:
        hashed_df = input_df.withColumn(
            "_draw", F.xxhash64(F.lit(order_seed), "row_id")
        )
        return with_running_totals(
            hashed_df, [], ["_draw", "row_id"], {"_rows": F.lit(1)}
        ).drop("_draw", "_rows_total")

    permuted_df = with_random_rank(
        df.select("row_id", F.struct(*features).alias("shuffled")), seed + 1
    ).drop("row_id")
    return (
        with_random_rank(df, seed)
        .join(permuted_df, "_rows_so_far")
        .drop("_rows_so_far")
    )


def compute_permutation_importance(
    df: DataFrame, model: TreeModel, seed: int = 42
) -> DataFrame:
    """Compute the increase in mean log loss when each feature is permuted on its own."""
    variants = [
        {
            "feature": permuted,
            **{
                name: F.col(f"shuffled.{name}" if name == permuted else name)
                for name in model.features
            },
        }
        for permuted in (None, *model.features)
    ]
    losses_df = (
        with_shuffled_features(df, model.features, seed)
        .select("label", explode_variants(variants))
        .withColumn("pred_prob", up_probability(model))
        .groupBy("feature")
        .agg(F.count("*").alias("test_rows"), F.avg(log_loss()).alias("shuffled_loss"))
    )
    # ``test_rows`` is constant across these few rows, so they all fall into one window partition.
    window = Window.partitionBy("test_rows")
    return (
        losses_df.withColumn(
            "base_loss",
            F.max(F.when(F.isnull("feature"), F.col("shuffled_loss"))).over(window),
        )
        .filter(F.isnotnull("feature"))
        .withColumn("importance", F.col("shuffled_loss") - F.col("base_loss"))
        .withColumn(
            "place",
            F.row_number().over(window.orderBy(F.desc("importance"), "feature")),
        )
        .select(
            "feature", "test_rows", "base_loss", "shuffled_loss", "importance", "place"
        )
    )


def _out_of_fold_probability(
    folds: Sequence[Fold], models: Sequence[TreeModel]
) -> Column:
    return up_probability_by(
        "fold", {fold.number: model for fold, model in zip(folds, models, strict=True)}
    )
