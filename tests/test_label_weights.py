"""Tests for uniqueness weights: overlapping and duplicate labels share the weight of the return periods they span."""

import random
from collections import Counter
from dataclasses import replace
from datetime import date
from statistics import mean

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, run_duckdb_sql
from tickertone.jobs.training import cross_validate_file
from tickertone.models.boosting import BoostingSettings
from tickertone.models.fitting import FitSpec, fit_models
from tickertone.models.trees import up_probability
from tickertone.operators.label_weights import with_uniqueness
from tickertone.operators.series import Series
from tickertone.plans.training_sql import LABEL_UNIQUENESS
from tickertone.sources.tables import create_local_dataframe

LABEL_SCHEMA = {
    "row_id": "bigint",
    "symbol": "string",
    "trade_date": "date",
    "label": "int",
}


@pytest.mark.parametrize("horizon", [1, 4, 100])
def test_uniqueness_matches_brute_force_concurrency_count(spark, horizon):
    rng = random.Random(horizon)
    days = [None, *[date(2023, 1, day) for day in range(1, 30)]]
    rows = [
        (row_id, rng.choice("AAAB"), rng.choice(days), rng.choice([0, 1, 1, None, 7]))
        for row_id in range(120)
    ]
    periods = sorted({(symbol, day) for _, symbol, day, _ in rows if day})
    label_spans = {
        row_id: [
            period for period in periods if period[0] == symbol and period[1] >= day
        ][:horizon]
        for row_id, symbol, day, label in rows
        if day and label in (0, 1)
    }
    concurrency = Counter(period for span in label_spans.values() for period in span)
    actual = with_uniqueness(
        create_local_dataframe(spark, rows, LABEL_SCHEMA), horizon=horizon
    ).collect()
    assert sorted((row.row_id, row.open_labels, row.uniqueness) for row in actual) == [
        (
            row_id,
            concurrency[span[0]],
            pytest.approx(mean(1 / concurrency[period] for period in span)),
        )
        for row_id, span in label_spans.items()
    ]


def test_uniqueness_weights_prevent_duplicate_dates_from_dominating_fit(spark):
    day_labels = [*[(1, 1)] * 30, *[(day, 0) for day in range(2, 12)]]
    df = create_local_dataframe(
        spark,
        [(0, "A", date(2023, 1, day), label) for day, label in day_labels],
        LABEL_SCHEMA,
    ).drop("symbol")
    df = with_uniqueness(df, Series((), "trade_date")).withColumn(
        "pos_avg", F.dayofmonth("trade_date") / 10
    )
    base_spec = FitSpec(BoostingSettings(trees=1, min_leaf_rows=40), ["pos_avg"])
    models = fit_models(df, [base_spec, replace(base_spec, weight=F.col("uniqueness"))])
    unweighted_prob, weighted_prob = df.select(
        [up_probability(model) for model in models]
    ).first()
    assert unweighted_prob > 0.7 and weighted_prob < 0.2


def test_weighted_cross_validation_outputs_weights_and_predicts_every_test_row(
    spark, odd_dir, tmp_path
):
    paths = (f"{odd_dir}/feature_rows.parquet", f"{tmp_path}/folds")
    stump_settings = BoostingSettings(trees=1, depth=1)
    roles_df = cross_validate_file(
        spark, *paths, horizon=5, settings=stump_settings, weigh_overlap=True
    )["roles"]
    expected = run_duckdb_sql(LABEL_UNIQUENESS, odd_dir)
    assert_same_rows(
        roles_df.filter("fold = 1").select(expected.column_names), expected
    )
    assert roles_df.filter("(fold_role = 'test') = (pred_prob IS NULL)").isEmpty()
