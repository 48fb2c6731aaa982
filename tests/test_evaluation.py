"""Tests for folds, metrics and backtests against hand-computed results."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickertone.models.trees import with_prediction_columns
from tickertone.operators import backtest, metrics
from tickertone.operators.folds import plan_folds
from tickertone.operators.series import Series
from tickertone.sources.tables import create_local_dataframe

FIRST_DAY = date(2023, 1, 1)
SINGLE_SERIES = Series((), "day")


def create_dates_df(spark, num_dates):
    return create_local_dataframe(
        spark,
        [(FIRST_DAY + timedelta(day),) for day in [0, *range(num_dates)]],
        {"trade_date": "date"},
    )


def predictions(spark, labels, probabilities):
    df = create_local_dataframe(
        spark, zip(labels, probabilities), {"label": "int", "pred_prob": "double"}
    )
    return with_prediction_columns(df, F.col("pred_prob"))


def signals(spark, *periods):
    rows = [(day, *period) for day, period in enumerate(periods)]
    return create_local_dataframe(
        spark, rows, {"day": "int", "day_return": "double", "pred_label": "int"}
    )


def test_plan_folds_assigns_remainder_dates_to_first_training_set(spark):
    folds = plan_folds(create_dates_df(spark, 20))
    test_ranges = [
        ((fold.test_start - FIRST_DAY).days, (fold.test_end - FIRST_DAY).days)
        for fold in folds
    ]
    assert test_ranges == [(5, 7), (8, 10), (11, 13), (14, 16), (17, 19)]
    assert [fold.train_rows for fold in folds] == [6, 9, 12, 15, 18]


def test_plan_folds_raises_on_too_few_dates(spark):
    with pytest.raises(ValueError, match="at least 6 dates"):
        plan_folds(create_dates_df(spark, 5))


def test_classification_report_counts_threshold_probability_as_up(spark):
    report = metrics.classification_report(
        predictions(spark, [0, 0, 1, 1, 1], [0.1, 0.5, 0.9, 0.7, 0.6])
    ).collect()
    assert [row.class_name for row in report] == ["down", "up", "macro", "weighted"]
    expected = [
        (2, 1, 1, 1.0, 0.5, 0.666667, 0.8),
        (3, 0, 3, 0.75, 1.0, 0.857143, 0.8),
        (5, 1, 4, 0.875, 0.75, 0.761905, 0.8),
        (5, 1, 4, 0.85, 0.8, 0.780952, 0.8),
    ]
    np.testing.assert_allclose([row[1:] for row in report], expected, atol=1e-6)


def test_classification_report_is_all_zeros_for_empty_input(spark):
    assert [
        row[1:]
        for row in metrics.classification_report(predictions(spark, [], [])).collect()
    ] == [(0,) * 7] * 4


def test_auc_matches_brute_force_pairwise_comparison(spark):
    rng = np.random.default_rng(5)
    labels = rng.integers(0, 2, 400)
    probabilities = (rng.integers(0, 30, 400) + 5 * labels) / 40
    differences = probabilities[labels == 1][:, None] - probabilities[labels == 0]
    actual = metrics.probability_scores(
        predictions(spark, labels.tolist(), probabilities)
    ).first()
    assert actual.auc == pytest.approx(
        np.mean((differences > 0) + (differences == 0) / 2), abs=1e-12
    )


def test_signal_applies_to_next_period_return(spark):
    curves_df = backtest.equity_curves(
        signals(spark, (0.01, 1), (0.10, 0), (-0.20, 1), (0.05, 1)), SINGLE_SERIES
    )
    actual = curves_df.orderBy("day").select("strat_cum", "bh_cum").collect()
    np.testing.assert_allclose(actual, [(1.1, 1.1), (1.1, 0.88), (1.155, 0.924)])


def test_equity_stays_at_zero_after_total_loss(spark):
    total_loss_df = signals(spark, (0.0, 1), (-1.0, 1), (0.5, 1), (None, 1), (0.5, 1))
    assert [
        row.strat_cum
        for row in backtest.equity_curves(total_loss_df, SINGLE_SERIES).collect()
    ] == [0, 0, 0]
    assert {
        row.max_drawdown
        for row in backtest.compute_risk_summary(total_loss_df, SINGLE_SERIES).collect()
    } == {1}
