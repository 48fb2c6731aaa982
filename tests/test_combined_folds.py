"""Tests for combinatorial purged cross-validation folds and their backtest paths."""

import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, run_duckdb_sql
from tests.test_boosting import SMALL_MODEL_SETTINGS
from tickertone.jobs.training import backtest_paths
from tickertone.models.validation import path_predictions
from tickertone.operators.backtest import compute_final_equity
from tickertone.operators.combined_folds import (
    explode_backtest_paths,
    build_combinatorial_folds,
    get_latest_path_signals,
)
from tickertone.operators.folds import filter_labelled
from tickertone.operators.grids import explode_variants
from tickertone.operators.latest import get_latest_rows
from tickertone.operators.purged_folds import plan_purged_folds, with_label_ends
from tickertone.operators.series import DAILY
from tickertone.plans.training import combinatorial_backtest
from tickertone.plans.training_sql import COMBINATORIAL_ROLES, PATH_BUY_AND_HOLD
from tickertone.sources.csv_files import write_csv
from tickertone.sources.workspace import materialize

SINGLE_STUMP_SETTINGS = replace(SMALL_MODEL_SETTINGS, trees=1, depth=1)


@pytest.fixture(scope="module")
def rows(odd):
    return materialize(
        filter_labelled(with_label_ends(odd("feature_rows"))), "with-ends"
    )


@pytest.fixture(scope="module")
def blocks(rows):
    return plan_purged_folds(rows)


@pytest.mark.parametrize("together", [1, 2, 3, 5])
def test_every_path_covers_every_block_once(blocks, together):
    folds = build_combinatorial_folds(blocks, together)
    path_count = math.comb(4, together - 1)
    assert len({fold.parts for fold in folds}) == len(folds) == math.comb(5, together)
    path_block_counts = Counter(
        pair for fold in folds for pair in zip(fold.paths, fold.parts)
    )
    assert path_block_counts == {
        (path, block): 1 for path in range(1, path_count + 1) for block in blocks
    }


@pytest.mark.parametrize("together", [0, 6])
def test_rejects_out_of_range_test_block_count(blocks, together):
    with pytest.raises(ValueError, match="between 1 and 5 blocks"):
        build_combinatorial_folds(blocks, together)


def test_fold_roles_match_reference_sql(rows, blocks, odd_dir):
    roles = explode_variants(
        {"fold": fold.number, "fold_role": fold.role}
        for fold in build_combinatorial_folds(blocks)
    )
    actual = rows.select("row_id", roles).select("fold", "row_id", "fold_role")
    assert_same_rows(actual, run_duckdb_sql(COMBINATORIAL_ROLES, odd_dir))


def test_train_predicate_matches_role_without_building_arrays(rows, blocks, capsys):
    folds = build_combinatorial_folds(blocks)
    null_date = F.lit(None).cast("date")
    with_nulls_df = rows.union(rows.withColumn("label_end", null_date)).union(
        rows.withColumn("trade_date", null_date)
    )
    role_checks = explode_variants(
        {"agrees": fold.trains.eqNullSafe(fold.role == "train")} for fold in folds
    )
    assert with_nulls_df.select(role_checks).where("NOT agrees").count() == 0
    rows.select(folds[0].trains).explain()
    assert "array" not in capsys.readouterr().out


def test_fold_is_fitted_on_training_rows_only(rows, blocks):
    fold = build_combinatorial_folds(blocks)[5]
    perturbed_df = rows.withColumn(
        "label", F.when(fold.trains, F.col("label")).otherwise(1 - F.col("label"))
    )
    baseline_preds, perturbed_preds = (
        path_predictions(df, [fold], SINGLE_STUMP_SETTINGS).drop("label")
        for df in (rows, perturbed_df)
    )
    assert_same_rows(
        baseline_preds.select("row_id", "pred_prob"),
        perturbed_preds.select("row_id", "pred_prob"),
        tolerance=0,
    )


def test_each_path_trades_latest_prediction_per_test_date(spark, odd_dir, tmp_path):
    tables = backtest_paths(
        spark,
        f"{odd_dir}/feature_rows.parquet",
        str(tmp_path),
        settings=SINGLE_STUMP_SETTINGS,
    )
    test_rows = run_duckdb_sql(
        f"SELECT fold, row_id FROM ({COMBINATORIAL_ROLES}) WHERE fold_role = 'test'",
        odd_dir,
    )
    assert_same_rows(
        tables["predictions"].dropna(subset="pred_prob").select("fold", "row_id"),
        test_rows,
    )
    assert tables["report"].select("path_no").distinct().count() == 4

    predictions_pdf = (
        tables["predictions"].toPandas().sort_values(["trade_date", "row_id"])
    )
    expected = {}
    for series_key, daily_pdf in predictions_pdf.groupby(["symbol", "path_no"]):
        daily_pdf = daily_pdf.drop_duplicates("trade_date", keep="last")
        forward_returns = daily_pdf.day_return.shift(-1)
        if np.isfinite(forward_returns).any():
            expected[series_key] = (1 + daily_pdf.pred_label * forward_returns)[
                np.isfinite(forward_returns)
            ].prod()
    actual = {
        (row.symbol, row.path_no): row.strat_final
        for row in tables["backtest"].collect()
    }
    assert expected and actual == pytest.approx(expected)


def test_all_paths_share_a_single_shuffle(rows, blocks, capsys):
    folds = build_combinatorial_folds(blocks)
    by_path = DAILY.split_by("path_no")
    reloaded_df = rows.withColumns(
        {"row_id": F.col("row_id") + 10**6, "day_return": F.lit(0.01)}
    ).where("row_id % 3 = 0")
    test_df = explode_backtest_paths(rows.union(rows).union(reloaded_df), folds)
    predictions_df = materialize(
        test_df.withColumn("pred_label", F.pmod(F.hash("row_id", "path_no"), 2)),
        "calls",
    )
    actual = compute_final_equity(
        get_latest_path_signals(predictions_df, folds, DAILY), by_path
    )
    actual.explain()
    assert "Exchange" not in capsys.readouterr().out.split("Generate")[0]
    assert_same_rows(
        actual,
        compute_final_equity(
            get_latest_rows(predictions_df, by_path.columns, "row_id"), by_path
        ),
        tolerance=0,
    )


def test_single_symbol_file_does_not_require_symbol_or_row_id(spark, odd, tmp_path):
    write_csv(odd("feature_rows").drop("symbol", "row_id"), f"{tmp_path}/features")
    tables = backtest_paths(
        spark,
        f"{tmp_path}/features",
        f"{tmp_path}/paths",
        together=5,
        settings=SINGLE_STUMP_SETTINGS,
    )
    assert [row.path_no for row in tables["backtest"].collect()] == [
        1
    ] and "symbol" not in tables["backtest"].columns


def test_all_paths_trade_same_dates_and_beat_buy_and_hold_on_sample_data(
    spark, sample_dir
):
    actual = combinatorial_backtest(spark, sample_dir)
    expected = run_duckdb_sql(PATH_BUY_AND_HOLD, sample_dir)
    assert_same_rows(actual.select(expected.column_names), expected)
    excess_returns = (
        actual.groupBy("path_no")
        .agg(F.expr("median(strat_final - bh_final) AS lead"))
        .collect()
    )
    assert (
        len({row.lead for row in excess_returns}) == 4
        and min(row.lead for row in excess_returns) > 0
    )
