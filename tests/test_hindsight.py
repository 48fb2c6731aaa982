"""Tests that guard against look-ahead bias: point-in-time features, purged folds and early stopping."""

import random
from dataclasses import replace
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, run_duckdb_sql
from tests.test_boosting import SMALL_MODEL_SETTINGS, create_continuous_features_df
from tickertone.functions.dates import utc_date
from tickertone.jobs.features import build_features_as_known
from tickertone.jobs.scoring import score_file
from tickertone.jobs.training import (
    cross_validate_file,
    train_from_file_with_early_stopping,
)
from tickertone.models.fitting import EarlyStopping, FitSpec, fit_models
from tickertone.models.store import load_model
from tickertone.models.trees import staged_scores
from tickertone.models.validation import purged_predictions
from tickertone.operators.folds import filter_labelled, plan_folds
from tickertone.operators.indicators import with_indicators
from tickertone.operators.point_in_time import (
    build_bar_versions,
    compute_point_in_time_indicators,
)
from tickertone.operators.prices import get_latest_bars
from tickertone.operators.purged_folds import (
    plan_purged_folds,
    with_label_ends,
    with_purged_roles,
)
from tickertone.plans.training_sql import PURGED_ROLES
from tickertone.schemas import SYMBOL_DAY, MissingColumnsError
from tickertone.sources.tables import create_local_dataframe, write_table
from tickertone.sources.workspace import materialize

SINGLE_STUMP_SETTINGS = replace(SMALL_MODEL_SETTINGS, trees=1, depth=1)
LARGE_MODEL_SETTINGS = replace(SMALL_MODEL_SETTINGS, trees=25, learning_rate=0.6)


@pytest.fixture(scope="module")
def noisy(spark):
    """Return rows labelled by the sign of a noisy sum of five features, which takes several trees to learn."""
    label = F.expr(
        "int(pos_avg + neu_avg + rsi_14 + ema_10 + sma_20 + row_id % 7 - 3 > 0)"
    )
    derived_columns = {
        "trade_date": F.expr("date_add('2023-01-01', int(row_id % 60))"),
        "label": label,
    }
    return materialize(
        create_continuous_features_df(spark, 1500, seed=5)
        .withColumns(derived_columns)
        .coalesce(1),
        "noisy",
    )


def test_point_in_time_indicators_use_only_bars_received_by_trade_date(spark, odd):
    shifted_received_at = F.expr(
        "received_at - IF(bar_id % 9 = 0, 3, 0) * INTERVAL 1 DAY"
    )
    bars_df = odd("price_bars").withColumn("received_at", shifted_received_at)
    point_in_time_df = materialize(
        compute_point_in_time_indicators(
            materialize(build_bar_versions(bars_df), "versions")
        ),
        "as-known",
    )
    for as_of_date in (date(2023, 8, 1), date(2023, 10, 18), date(2023, 12, 28)):
        received_df = bars_df.filter(utc_date("received_at") <= as_of_date)
        expected = (
            with_indicators(get_latest_bars(received_df))
            .filter(F.col("trade_date") == as_of_date)
            .toArrow()
        )
        assert expected.num_rows > 0
        assert_same_rows(
            point_in_time_df.filter(F.col("trade_date") == as_of_date),
            expected,
            tolerance=0,
        )


def test_indicators_cover_only_dates_with_on_time_news_but_use_full_bar_history(odd):
    def inject_duplicates_and_nulls(df, id_column, *columns):
        null_exprs = {
            column: F.when(F.col(id_column) % 41 != index, F.col(column))
            for index, column in enumerate(columns)
        }
        return df.union(df.filter(F.col(id_column) % 3 == 0)).withColumns(null_exprs)

    bars_df = inject_duplicates_and_nulls(
        odd("price_bars"),
        "bar_id",
        "symbol",
        "trade_date",
        "received_at",
        "close_price",
    )
    news_df = inject_duplicates_and_nulls(
        odd("news_days"), "row_id", "symbol", "news_date", "received_at"
    )
    all_dates_df = materialize(
        compute_point_in_time_indicators(
            materialize(build_bar_versions(bars_df), "versions")
        ),
        "as-known",
    )
    on_time_news_df = news_df.filter(
        utc_date("received_at") <= F.col("news_date")
    ).withColumnRenamed("news_date", "trade_date")
    expected = all_dates_df.join(
        on_time_news_df, ["symbol", "trade_date"], "semi"
    ).toArrow()
    assert 0 < expected.num_rows < all_dates_df.count()
    assert_same_rows(
        compute_point_in_time_indicators(
            materialize(build_bar_versions(bars_df, news_df), "versions")
        ),
        expected,
        tolerance=0,
    )
    assert compute_point_in_time_indicators(
        build_bar_versions(bars_df, news_df.limit(0))
    ).isEmpty()


def test_point_in_time_query_plan_has_single_join(odd, capsys):
    compute_point_in_time_indicators(
        materialize(build_bar_versions(odd("price_bars")), "versions")
    ).explain()
    assert capsys.readouterr().out.count("Join") == 1


def test_point_in_time_features_can_be_scored_and_require_received_at(
    spark, odd, odd_dir, scorer, tmp_path
):
    news_path = f"{odd_dir}/news_days.parquet"
    price_path = f"{odd_dir}/price_bars.parquet"
    features_df = build_features_as_known(
        spark, news_path, price_path, scorer, f"{tmp_path}/features"
    )
    scored_df = score_file(
        spark,
        f"{odd_dir}/saved_trees.parquet",
        f"{tmp_path}/features",
        f"{tmp_path}/scored",
    )
    assert scored_df.count() == features_df.count() > 0
    write_table(odd("price_bars").drop("received_at"), f"{tmp_path}/bars")
    with pytest.raises(MissingColumnsError, match="received_at"):
        build_features_as_known(
            spark, news_path, f"{tmp_path}/bars", scorer, f"{tmp_path}/features"
        )


@pytest.mark.parametrize("horizon, embargo", [(0, 0), (1, 5), (4, 2)])
def test_purged_folds_exclude_exactly_the_overlapping_and_embargoed_rows(
    spark, horizon, embargo
):
    rng = random.Random(horizon)
    symbol_days = [
        (symbol, date(2023, 1, 1) + timedelta(rng.randrange(90)))
        for symbol in "AAAAAABBC" * 25
    ]
    rows = [
        (row_id, *symbol_day, rng.choice([0, 1, 1, None]))
        for row_id, symbol_day in enumerate(symbol_days)
    ]
    df = create_local_dataframe(
        spark, rows, {"row_id": "bigint", **SYMBOL_DAY, "label": "int"}
    )
    df = filter_labelled(with_label_ends(df, horizon=horizon))
    actual = with_purged_roles(df, plan_purged_folds(df, 4, embargo)).collect()

    def get_horizon_ordinals(row):
        remaining_dates = sorted(
            {
                day
                for symbol, day in symbol_days
                if symbol == row.symbol and day >= row.trade_date
            }
        )
        return set(
            range(
                row.trade_date.toordinal(),
                remaining_dates[: horizon + 1][-1].toordinal() + 1,
            )
        )

    assert len(actual) == 4 * sum(label is not None for *_, label in rows)
    for fold in plan_folds(df, 4):
        fold_rows = [row for row in actual if row.fold == fold.number]
        test_rows = {
            row
            for row in fold_rows
            if fold.test_start <= row.trade_date <= fold.test_end
        }
        test_range = range(
            fold.test_start.toordinal(),
            max(max(get_horizon_ordinals(row)) for row in test_rows) + 1,
        )
        embargoed_dates = sorted(
            {
                row.trade_date
                for row in fold_rows
                if row.trade_date.toordinal() > test_range[-1]
            }
        )[:embargo]
        for row in fold_rows:
            role_conditions = {
                "test": row in test_rows,
                "purged": get_horizon_ordinals(row) & set(test_range),
                "embargoed": row.trade_date in embargoed_dates,
            }
            assert row.fold_role == next(
                filter(role_conditions.get, role_conditions), "train"
            )


def test_purged_fold_fits_on_training_rows_only(noisy):
    df = materialize(with_label_ends(noisy), "with-ends")
    fold = plan_purged_folds(df)[2]
    flipped_df = df.withColumn(
        "label", F.when(fold.trains, F.col("label")).otherwise(1 - F.col("label"))
    )
    expected_df, actual_df = (
        purged_predictions(input_df, [fold], SMALL_MODEL_SETTINGS).drop("label")
        for input_df in (df, flipped_df)
    )
    assert_same_rows(expected_df, actual_df, tolerance=0)
    assert expected_df.filter("(fold_role = 'test') = (pred_prob IS NULL)").isEmpty()


def test_cross_validation_on_edge_cases_matches_reference_sql_and_reports_every_fold(
    spark, odd_dir, tmp_path
):
    tables = cross_validate_file(
        spark,
        f"{odd_dir}/feature_rows.parquet",
        str(tmp_path),
        settings=SINGLE_STUMP_SETTINGS,
    )
    expected = run_duckdb_sql(PURGED_ROLES, odd_dir)
    assert_same_rows(tables["roles"].select(expected.column_names), expected)
    assert tables["report"].count() == 20 and {
        "accuracy",
        "precision",
        "recall",
        "f1",
    } < set(tables["report"].columns)


def test_cross_validation_raises_on_too_few_dates_or_empty_training_set(
    spark, noisy, tmp_path
):
    for num_dates, error_message in ((5, "at least 6 dates"), (6, "no labelled rows")):
        write_table(
            noisy.filter(F.col("trade_date") <= date(2023, 1, num_dates)),
            f"{tmp_path}/features",
        )
        with pytest.raises(ValueError, match=error_message):
            cross_validate_file(spark, f"{tmp_path}/features", f"{tmp_path}/folds")


def test_early_stopping_truncates_model_and_halts_when_loss_stops_improving(
    spark, noisy
):
    fold = plan_folds(noisy)[-2]

    def fit_and_count_jobs(spec):
        job_group = f"fit {spec.early_stop is None}"
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
        (model,) = fit_models(noisy, [spec])
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return model, len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(job_group)
        )

    full_model, full_job_count = fit_and_count_jobs(
        FitSpec(LARGE_MODEL_SETTINGS, where=fold.trains)
    )
    stopped_model, stopped_job_count = fit_and_count_jobs(
        FitSpec(
            LARGE_MODEL_SETTINGS,
            where=fold.trains,
            early_stop=EarlyStopping(fold.tests),
        )
    )
    losses = [
        row.log_loss
        for row in sorted(staged_scores(noisy.filter(fold.tests), full_model).collect())
    ]
    num_trees = next(
        count for count in range(1, len(losses)) if losses[count] >= losses[count - 1]
    )
    assert (
        1 < num_trees < 15
        and stopped_model.trees == full_model.first_trees(num_trees).trees
    )
    assert stopped_job_count < 0.8 * full_job_count


def test_saved_model_uses_early_stopped_tree_count_without_test_set_leakage(
    spark, noisy, tmp_path
):
    is_test_row = plan_folds(noisy)[-1].tests
    flipped_df = noisy.withColumn(
        "label", F.when(is_test_row, 1 - F.col("label")).otherwise(F.col("label"))
    )
    curves = []
    for df in (flipped_df, noisy):
        write_table(df, f"{tmp_path}/features")
        curve_df = train_from_file_with_early_stopping(
            spark, f"{tmp_path}/features", f"{tmp_path}/model", LARGE_MODEL_SETTINGS
        )
        curves.append(sorted(curve_df.collect()))
    for flipped_row, original_row in zip(*curves, strict=True):
        assert (*flipped_row[:-1], 1 - flipped_row.test_accuracy) == pytest.approx(
            original_row
        )
    (refitted_model,) = fit_models(
        noisy, [FitSpec(replace(LARGE_MODEL_SETTINGS, trees=len(curves[0])))]
    )
    assert load_model(spark, f"{tmp_path}/model") == refitted_model
