"""Test that predictions are published only after passing an audit against the current release."""

import math
from datetime import date

import pytest

from tickertone.cli import main
from tickertone.jobs import release_audit
from tickertone.jobs.release_audit import (
    AuditThresholds,
    summarize_prediction_changes,
    publish_audited,
)
from tickertone.operators.series import DAILY
from tickertone.sources.manifests import ReleaseConflictError
from tickertone.sources.releases import ReleaseStore
from tickertone.sources.tables import create_local_dataframe

PREDICTION_SCHEMA = {
    "row_id": "bigint",
    "symbol": "string",
    "trade_date": "date",
    "pred_prob": "double",
    "pred_label": "int",
}
BASELINE_PREDICTIONS = [("A", day, 0.75, 1) for day in (1, 2, 3, 4)]


def predictions(spark, rows):
    records = [
        (row_id, symbol, date(2023, 1, day), *prediction, 0.01)
        for row_id, (symbol, day, *prediction) in enumerate(rows)
    ]
    return create_local_dataframe(
        spark, records, {**PREDICTION_SCHEMA, "day_return": "double"}
    )


def test_assigns_one_change_type_per_symbol_and_date(spark):
    old = [*BASELINE_PREDICTIONS, (None, 1, 0.5, 1), ("GONE", 9, 0.5, 1)]
    new = [
        BASELINE_PREDICTIONS[0],
        ("A", 2, 0.8, 1),
        ("A", 3, 0.2, 0),
        ("A", 5, 0.5, 1),
        (None, 1, 0.5, 1),
    ]
    new += [
        ("B", 1, math.nan, 1),
        ("B", 2, None, 1),
        ("B", 3, 0.5, 2),
        ("B", 4, 1.0, 1),
    ]
    changes = summarize_prediction_changes(
        predictions(spark, old), predictions(spark, new), DAILY
    )
    assert {symbol: counts for symbol, *counts in changes.collect()} == {
        "A": [1, 1, 1, 1, 1, 0, date(2023, 1, 2)],
        "B": [4, 0, 0, 0, 0, 3, None],
        "GONE": [0, 1, 0, 0, 0, 0, date(2023, 1, 9)],
        None: [0, 0, 0, 0, 1, 1, None],
    }


def test_failed_audit_does_not_publish_or_consume_release_number(spark, tmp_path):
    store = ReleaseStore(spark, f"{tmp_path}/store")
    rows_with_flip = [*BASELINE_PREDICTIONS, ("A", 2, 0.25, 0)]
    assert publish_audited(predictions(spark, BASELINE_PREDICTIONS), store).number == 1
    predictions(spark, rows_with_flip[1:]).write.parquet(f"{tmp_path}/cut.parquet")
    with pytest.raises(
        ValueError,
        match="1 of 4 predictions are withdrawn.*1 of 4 predictions are flipped",
    ):
        main(
            [
                "publish",
                "--predictions",
                f"{tmp_path}/cut.parquet",
                "--store",
                f"{tmp_path}/store",
                "--audit",
            ]
        )
    assert store.numbers() == [1]

    assert (
        publish_audited(
            predictions(spark, rows_with_flip), store, AuditThresholds(flipped=0.25)
        ).number
        == 2
    )
    assert (
        list(store.read()) == ["predictions", "changes", "backtest"]
        and store.read()["changes"].first().flipped == 1
    )


def test_concurrent_publish_during_audit_raises_conflict(spark, tmp_path, monkeypatch):
    def publish_competing_release(*_):
        store.draft().publish()
        return []

    store = ReleaseStore(spark, f"{tmp_path}/store")
    monkeypatch.setattr(release_audit, "_objections", publish_competing_release)
    with pytest.raises(ReleaseConflictError):
        publish_audited(predictions(spark, []).drop("symbol"), store)
    assert store.numbers() == [1]


def test_publish_with_stale_state_after_rollback_raises_conflict(spark, tmp_path):
    store = ReleaseStore(spark, f"{tmp_path}/store")
    assert [store.draft().publish(store.state()) for _ in range(2)] == [1, 2]
    previous_state = store.state()
    store.roll_back(1)
    with pytest.raises(ReleaseConflictError):
        store.draft().publish(previous_state)
    assert store.state() == (2, 1) and store.draft().publish(store.state()) == 3


def test_thresholds_must_be_between_zero_and_one():
    with pytest.raises(ValueError, match="between 0 and 1"):
        AuditThresholds(flipped=5)
