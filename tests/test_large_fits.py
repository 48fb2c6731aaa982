"""Tests that fits on large datasets share Spark jobs and produce the same trees as Spark ML."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.test_boosting import create_continuous_features_df
from tickertone.models import large_fits, row_blocks
from tickertone.models.boosting import BoostingSettings
from tickertone.models.fitting import EarlyStopping, FitSpec, fit_models
from tickertone.models.small_fits import fit_arrays
from tickertone.models.ties import tie_breaking_weight
from tickertone.schemas import FEATURES
from tickertone.sources.workspace import materialize, get_checkpoint_dir

SETTINGS = BoostingSettings(trees=7, depth=4)


@pytest.fixture(scope="module")
def noisy(spark):
    return materialize(create_continuous_features_df(spark, 3000, seed=3), "noisy")


def test_large_fits_share_one_job_per_tree_level(spark):
    df = spark.range(90_000).selectExpr(
        "id", "sin(id) AS x", "int(sin(id) + cos(id * id) > 0) AS label"
    )
    settings = BoostingSettings(trees=5, depth=3)
    row_limits = range(70_000, 90_000, 5000)
    sc = spark.sparkContext
    initial_checkpoint_files = set(Path(get_checkpoint_dir(spark)).rglob("part-*"))
    sc.setLocalProperty("spark.jobGroup.id", "many rows")
    models = fit_models(
        df, [FitSpec(settings, ["x"], F.col("id") < limit) for limit in row_limits]
    )
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert (
        len(sc.statusTracker().getJobIdsForGroup("many rows"))
        < 3 * settings.trees * settings.depth
    )
    assert (
        set(Path(get_checkpoint_dir(spark)).rglob("part-*")) <= initial_checkpoint_files
    )

    table = df.toArrow()
    for limit, model in zip(row_limits, models):
        features = {"x": table["x"].to_numpy()[:limit]}
        expected_model = fit_arrays(
            features, table["label"].to_numpy()[:limit], settings
        )
        np.testing.assert_allclose(
            model.margins(features), expected_model.margins(features), atol=1e-9
        )


def test_trees_match_spark_ml_with_missing_values_weights_and_early_stopping(noisy):
    base_spec = FitSpec(
        SETTINGS, tie_weight=tie_breaking_weight(FEATURES, SETTINGS.seed)
    )
    specs = [
        base_spec,
        FitSpec(
            BoostingSettings(trees=3, depth=2, bins=16),
            FEATURES[1:5],
            F.col("row_id") < 2000,
        ),
        replace(
            base_spec,
            settings=BoostingSettings(trees=3, depth=3),
            weight=1 + F.col("row_id") % 7,
        ),
        replace(
            base_spec,
            early_stop=EarlyStopping(F.col("row_id") >= 1500, least_gain=0.01),
        ),
    ]
    actual = fit_models(noisy, specs, spark_ml_rows=0)
    expected = fit_models(noisy, specs)
    for model, expected_model in zip(actual, expected):
        assert model.node_rows() == [
            pytest.approx(node, abs=1e-9) for node in expected_model.node_rows()
        ]
    assert len(actual[-1].trees) < SETTINGS.trees


def test_model_is_independent_of_partitioning_other_fits_and_margin_caching(
    noisy, monkeypatch
):
    spec = FitSpec(replace(SETTINGS, trees=4))
    (standalone_model,) = fit_models(noisy, [spec], spark_ml_rows=0)
    monkeypatch.setattr(row_blocks, "_LEAST_TASK_ROWS", 500)
    monkeypatch.setattr(row_blocks, "_SUMS_MERGED_AT_ONCE", 3)
    monkeypatch.setattr(row_blocks, "_LONGEST_LINEAGE", 3)
    monkeypatch.setattr(large_fits, "_JOBS_PER_UPDATE", 5)
    single_class_model, batched_model = fit_models(
        noisy, [replace(spec, where=F.col("label") == 1), spec], spark_ml_rows=0
    )
    assert batched_model == standalone_model
    assert [len(tree) for tree in single_class_model.trees.values()] == [1] * 4
