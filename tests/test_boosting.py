"""Tests for gradient-boosted tree training, model persistence and feature attribution."""

import itertools
import math
from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tickertone.jobs import training
from tickertone.models.boosting import BoostingSettings, to_model
from tickertone.models.fitting import (
    FitSpec,
    fit_classifier,
    fit_models,
    extract_fitted_trees,
    plan_bins,
)
from tickertone.models.per_symbol import fit_per_symbol, with_per_symbol_predictions
from tickertone.models.shapley import with_contributions
from tickertone.models.small_fits import fit_arrays
from tickertone.models.store import load_model, read_nodes, save_model
from tickertone.models.trees import LEAF, ROOT, Node, TreeModel, with_predictions
from tickertone.models.validation import compare_models, with_shuffled_features
from tickertone.operators.folds import filter_labelled, plan_folds
from tickertone.plans.inputs import load_saved_model
from tickertone.schemas import FEATURES, SYMBOL_DAY, double_fields
from tickertone.sources.tables import read_table, create_local_dataframe
from tickertone.sources.workspace import get_checkpoint_dir

SMALL_MODEL_SETTINGS = BoostingSettings(trees=6, depth=3)
DEEP_MODEL_SETTINGS = BoostingSettings(trees=5, depth=4)


def create_xor_features_df(spark, num_rows, seed):
    """Create rows labelled 1 when exactly one of two features is high (XOR) or a third is missing."""
    rng = np.random.default_rng(seed)
    values = dict(
        zip(FEATURES, rng.integers(0, 20, (len(FEATURES), num_rows)).astype(float))
    )
    is_missing = rng.random(num_rows) < 0.15
    values["rsi_14"][is_missing] = rng.choice(
        [np.nan, np.inf, -np.inf], is_missing.sum()
    )
    labels = ((values["pos_avg"] > 13) != (values["day_return"] > 15)) | is_missing
    keys = [
        (i, "AB"[i % 3 == 0], date(2023, 1, 1) + timedelta(i % 60), int(labels[i]))
        for i in range(num_rows)
    ]
    schema = {
        "row_id": "bigint",
        **SYMBOL_DAY,
        "label": "int",
        **double_fields(FEATURES),
    }
    return create_local_dataframe(
        spark, [(*key, *row) for key, row in zip(keys, zip(*values.values()))], schema
    )


def create_continuous_features_df(spark, num_rows, seed):
    """Create noisy rows for one symbol with all-distinct feature values and 10% missing in two features."""
    rng = np.random.default_rng(seed)
    values = rng.normal(size=(num_rows, len(FEATURES)))
    labels = (
        values[:, 0] * values[:, 3]
        + np.sin(2 * values[:, 2])
        + rng.normal(size=num_rows)
        > 0
    )
    values[:, 2:4][rng.random((num_rows, 2)) < 0.1] = np.nan
    schema = {
        "row_id": "bigint",
        "symbol": "string",
        "label": "int",
        **double_fields(FEATURES),
    }
    return create_local_dataframe(
        spark, [(i, "A", int(labels[i]), *values[i]) for i in range(num_rows)], schema
    )


@pytest.fixture(scope="module")
def noisy(spark):
    return create_continuous_features_df(spark, 3000, seed=3)


@pytest.fixture(scope="module")
def unseen(spark):
    return create_continuous_features_df(spark, 3000, seed=4)


@pytest.fixture(scope="module")
def rows(spark):
    return create_xor_features_df(spark, 900, seed=1)


@pytest.fixture(scope="module")
def model(rows):
    return fit_models(rows, [FitSpec(SMALL_MODEL_SETTINGS)])[0]


def test_learns_xor_rule_with_missing_values(spark, model):
    assert (
        compare_models(create_xor_features_df(spark, 2000, seed=2), {"own": model})
        .first()
        .own_accuracy
        > 0.97
    )
    assert list(model.trees) == [1, 2, 3, 4, 5, 6]
    assert all(
        max(tree) < 2**4 and tree[ROOT].cover == 900 for tree in model.trees.values()
    )


def test_deep_trees_match_exhaustive_split_search(noisy):
    pdf = noisy.toPandas()
    settings = replace(DEEP_MODEL_SETTINGS, bins=32)
    splits = [
        np.where(pdf[name].isna(), missing_left, pdf[name] < edge)
        for name in FEATURES
        for edge in (
            *np.nanquantile(pdf[name], np.arange(1, 32) / 32, method="inverted_cdf"),
            np.inf,
        )
        for missing_left in (False, True)
    ]

    def fit_predict_tree(node_mask, targets, depth):
        candidates = [(node_mask & left, node_mask & ~left) for left in splits if depth]
        candidates = [
            masks
            for masks in candidates
            if min(map(np.sum, masks)) >= settings.min_leaf_rows
        ]
        if not candidates:
            return node_mask * targets[node_mask].mean()
        best_split = min(
            candidates,
            key=lambda masks: sum(mask.sum() * targets[mask].var() for mask in masks),
        )
        return sum(fit_predict_tree(mask, targets, depth - 1) for mask in best_split)

    labels = pdf.label.to_numpy()
    root_mask = np.ones(len(pdf), bool)
    margins = 2 * fit_predict_tree(root_mask, 2.0 * labels - 1, 4)
    for _ in range(settings.trees - 1):
        margins += 0.3 * fit_predict_tree(
            root_mask, 4 * (labels - 1 / (1 + np.exp(-margins))), 4
        )

    values = {name: pdf[name].to_numpy() for name in FEATURES}
    for fitted_model in (
        fit_arrays(values, labels, settings),
        fit_models(noisy, [FitSpec(settings)])[0],
    ):
        np.testing.assert_allclose(fitted_model.margins(values), margins, atol=1e-9)


def test_exported_trees_match_spark_ml_predictions(spark, noisy, unseen):
    ((binning, row_count),) = plan_bins(noisy, [FitSpec(DEEP_MODEL_SETTINGS)])
    classifier = fit_classifier(noisy, row_count, binning, FitSpec(DEEP_MODEL_SETTINGS))
    binned_df = unseen.withColumn("bins", array_to_vector(binning.as_column()))
    expected = classifier.transform(binned_df).select(
        "row_id", vector_to_array("probability")[1].alias("pred_prob")
    )
    exported_model = to_model(
        extract_fitted_trees(spark, classifier), binning, DEEP_MODEL_SETTINGS
    )
    assert_same_rows(
        with_predictions(unseen, exported_model).select("row_id", "pred_prob"),
        expected,
        tolerance=1e-12,
    )
    assert noisy.select(binning.as_column()[0]).distinct().count() == 256


def test_trees_are_independent_of_partitioning_and_other_fits(spark):
    df = create_continuous_features_df(spark, 20_000, seed=5)
    (standalone_model,) = fit_models(df.repartition(4), [FitSpec(DEEP_MODEL_SETTINGS)])
    specs = [
        FitSpec(SMALL_MODEL_SETTINGS, ["neg_avg"], F.col("row_id") < 500),
        FitSpec(replace(DEEP_MODEL_SETTINGS, trees=7)),
    ]
    assert fit_models(df.repartition(8), specs)[1].first_trees(5) == standalone_model


@pytest.mark.parametrize("condition", ["row_id = 0", "row_id < 3", "label = 1"])
def test_fit_handles_few_rows_or_single_class(rows, condition):
    subset_df = rows.where(condition)
    (fitted_model,) = fit_models(
        subset_df, [FitSpec(replace(SMALL_MODEL_SETTINGS, trees=2))]
    )
    assert compare_models(subset_df, {"own": fitted_model}).first().own_accuracy > 0.5


def test_fit_raises_on_empty_input(rows):
    with pytest.raises(ValueError, match="no labelled rows"):
        fit_models(rows.limit(0), [FitSpec(SMALL_MODEL_SETTINGS)])


def test_fold_has_no_leakage_from_test_or_later_dates(odd, tmp_path):
    labelled_df = filter_labelled(odd("feature_rows"))
    third_fold = plan_folds(labelled_df)[2]
    perturbed_df = labelled_df.withColumns(
        {
            "label": F.when(third_fold.trains, F.col("label")).otherwise(
                1 - F.col("label")
            ),
            "pos_avg": F.when(
                third_fold.trains | third_fold.tests, F.col("pos_avg")
            ).otherwise(0.31),
        }
    )
    baseline_preds, perturbed_preds = (
        training.write_out_of_fold(
            df, str(tmp_path / name), SMALL_MODEL_SETTINGS
        ).select("row_id", "fold", "pred_prob")
        for name, df in (("honest", labelled_df), ("tampered", perturbed_df))
    )
    assert_same_rows(
        perturbed_preds.where("fold <= 3"),
        baseline_preds.where("fold <= 3"),
        tolerance=0,
    )
    assert perturbed_preds.where("fold = 5").intersect(baseline_preds).isEmpty()


def test_loads_latest_complete_model_version_with_same_predictions(
    spark, rows, model, tmp_path
):
    path = str(tmp_path / "new" / "model")
    save_model(spark, model.first_trees(1), path)
    save_model(spark, model, path)
    loaded = load_model(spark, path)
    assert loaded == model
    reordered_df = with_predictions(
        rows.select(*reversed(FEATURES), "row_id"), loaded
    ).select("row_id", "pred_prob")
    assert_same_rows(
        reordered_df,
        with_predictions(rows, model).select("row_id", "pred_prob"),
        tolerance=0,
    )

    next(tmp_path.glob("new/model/version=2/*/_SUCCESS")).unlink()
    assert load_model(spark, path) == model.first_trees(1)


def test_only_a_better_model_is_promoted(spark, rows, tmp_path):
    baseline_model = TreeModel(FEATURES, {1: {ROOT: Node(cover=1)}})
    save_model(spark, baseline_model, str(tmp_path))
    assert (
        training.promote_if_better(rows, str(tmp_path), SMALL_MODEL_SETTINGS)
        .first()
        .promoted
    )
    champion = load_model(spark, str(tmp_path))
    assert len(champion.trees) == SMALL_MODEL_SETTINGS.trees
    assert (
        not training.promote_if_better(
            rows, str(tmp_path), BoostingSettings(trees=1, depth=1)
        )
        .first()
        .promoted
    )
    assert load_model(spark, str(tmp_path)) == champion


def test_tuning_saves_best_candidate(spark, rows, tmp_path):
    report = training.tune_hyperparameters(
        rows, str(tmp_path), depths=(1, 3), tree_counts=(2, 6)
    ).collect()
    assert [(row.max_depth, row.tree_count) for row in report if row.is_best] == [
        (3, 6)
    ]
    assert (
        load_model(spark, str(tmp_path))
        == fit_models(rows, [FitSpec(SMALL_MODEL_SETTINGS)])[0]
    )


def test_distributed_fit_of_oversized_symbol_matches_single_task_fit(
    spark, rows, tmp_path
):
    single_task_path = str(tmp_path / "in tasks")
    distributed_path = str(tmp_path / "spread")
    fit_per_symbol(rows, single_task_path, SMALL_MODEL_SETTINGS)
    fit_per_symbol(rows, distributed_path, SMALL_MODEL_SETTINGS, task_rows=400)
    model_a = load_model(spark, distributed_path, "A")
    assert model_a.node_rows() == [
        pytest.approx(node, abs=1e-12)
        for node in load_model(spark, single_task_path, "A").node_rows()
    ]
    assert model_a.trees[1][ROOT].cover == 600

    with_unknown_df = rows.replace("B", "unknown", "symbol")
    scored_df = with_per_symbol_predictions(
        with_unknown_df, distributed_path, task_rows=100
    )
    assert_same_rows(
        scored_df.where("symbol = 'A'"),
        with_predictions(rows.where("symbol = 'A'"), model_a),
        tolerance=0,
    )
    assert scored_df.where("pred_prob IS NULL").count() == 300
    with pytest.raises(KeyError):
        load_model(spark, distributed_path, "unknown")


def test_single_task_and_distributed_fits_match_on_continuous_features(
    spark, noisy, unseen, tmp_path
):
    models = []
    for task_rows in (10_000, 100):
        fit_per_symbol(
            noisy,
            f"{tmp_path}/{task_rows}",
            replace(DEEP_MODEL_SETTINGS, trees=10),
            task_rows=task_rows,
        )
        models.append(load_model(spark, f"{tmp_path}/{task_rows}", "A"))
    assert_same_rows(
        *[with_predictions(unseen, fitted_model) for fitted_model in models],
        tolerance=1e-12,
    )


def test_single_task_and_distributed_fits_match_on_small_input_with_ties(
    spark, sample_dir, tmp_path
):
    df = filter_labelled(read_table(spark, sample_dir, "feature_rows"))
    top_symbols = [
        row.symbol
        for row in df.groupBy("symbol")
        .count()
        .orderBy(F.desc("count"), "symbol")
        .take(3)
    ]
    for task_rows in (10_000, 10):
        fit_per_symbol(
            df.where(F.col("symbol").isin(top_symbols)),
            f"{tmp_path}/{task_rows}",
            task_rows=task_rows,
        )
    node_dfs = [
        read_nodes(spark, f"{tmp_path}/{task_rows}") for task_rows in (10_000, 10)
    ]
    assert node_dfs[0].select("symbol", "tree_no").distinct().count() == 150
    assert_same_rows(*node_dfs)


def test_fit_leaves_no_checkpoint_files(spark, rows):
    files_before = set(Path(get_checkpoint_dir(spark)).rglob("part-*"))
    fit_models(rows, [FitSpec(BoostingSettings(trees=1))])
    assert set(Path(get_checkpoint_dir(spark)).rglob("part-*")) <= files_before


def test_per_symbol_models_do_not_depend_on_arrow_string_width(
    noisy, setting, tmp_path
):
    predictions = []
    for large_types in ("false", "true"):
        setting("spark.sql.execution.arrow.useLargeVarTypes", large_types)
        fit_per_symbol(noisy, f"{tmp_path}/{large_types}", SMALL_MODEL_SETTINGS)
        predictions.append(
            with_per_symbol_predictions(noisy, f"{tmp_path}/{large_types}")
            .select("pred_prob")
            .toArrow()
        )
    assert_same_rows(*predictions, tolerance=0)


def test_feature_shuffle_is_a_global_permutation(spark):
    df = spark.range(25_000).selectExpr("id AS row_id", "id AS x")
    pairs = (
        with_shuffled_features(df, ["x"])
        .select("x", F.col("shuffled.x").alias("other"))
        .toPandas()
    )
    assert sorted(pairs.other) == list(range(25_000))
    assert abs(pairs.x.corr(pairs.other)) < 0.03
    permutation = dict(zip(pairs.x, pairs.other))
    cycle_lengths = []
    while permutation:
        size_before = len(permutation)
        row_id = next(iter(permutation))
        while row_id in permutation:
            row_id = permutation.pop(row_id)
        cycle_lengths.append(size_before - len(permutation))
    assert max(cycle_lengths) > 10_000 and 3 < len(cycle_lengths) < 25


def test_contributions_match_brute_force_shapley_values(spark, odd, odd_dir):
    model = load_saved_model(spark, odd_dir)
    df = odd("feature_rows").orderBy("row_id").limit(12).select("row_id", *FEATURES)

    def compute_expectation(tree, row, subset, node_id=ROOT):
        node = tree[node_id]
        if node.feature == LEAF:
            return node.leaf_value
        if node.feature not in subset:
            children = (2 * node_id, 2 * node_id + 1)
            return (
                sum(
                    tree[child].cover * compute_expectation(tree, row, subset, child)
                    for child in children
                )
                / node.cover
            )
        value = row[node.feature]
        goes_left = (
            node.missing_left
            if value is None or not math.isfinite(value)
            else value < node.split_value
        )
        return compute_expectation(tree, row, subset, 2 * node_id + (not goes_left))

    actual = {
        (row.row_id, row.feature): row
        for row in with_contributions(df, model).collect()
    }
    subsets = [
        frozenset(subset)
        for size in range(10)
        for subset in itertools.combinations(FEATURES, size)
    ]
    for row in df.collect():
        values = {
            subset: sum(
                compute_expectation(tree, row, subset) for tree in model.trees.values()
            )
            for subset in subsets
        }
        for name in FEATURES:
            coalitions = [subset for subset in subsets if name not in subset]
            marginals = [
                (values[subset | {name}] - values[subset]) / math.comb(8, len(subset))
                for subset in coalitions
            ]
            assert actual[row.row_id, name].contribution == pytest.approx(
                sum(marginals) / 9, abs=1e-12
            )
            assert actual[row.row_id, name].base_margin == pytest.approx(
                values[frozenset()], abs=1e-12
            )
