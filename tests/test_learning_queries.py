"""Test ML queries: row counts against SQL, convergence against NumPy, and accuracy on held-out dates."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pytest

from tests.comparison import assert_same_rows, run_duckdb_sql
from tickertone.jobs.inputs import read_lexicon
from tickertone.operators.news import with_clean_headline
from tickertone.operators.sentiment import with_sentiment
from tickertone.plans import evaluation, scoring, sentiment, training
from tickertone.plans.evaluation_sql import LABELLED_PREDICTIONS
from tickertone.plans.features_sql import FEATURE_TABLE, FINITE_FEATURE_ROWS
from tickertone.plans.scoring_sql import SCORED_ROWS
from tickertone.plans.sentiment_sql import EXTERNAL_SCORES
from tickertone.plans.training_sql import FOLD_ROLES, PURGED_ROLES
from tickertone.schemas import FEATURES, TONES
from tickertone.sources.tables import read_table

BOOSTING_QUERIES = [
    training.build_features_and_train,
    training.train_direction_model,
    training.train_with_early_stopping,
    training.purged_cross_validation,
    training.retrain_and_rescore,
    training.walk_forward_predictions,
    training.walk_forward_backtest,
    training.tune_direction_model,
    training.promote_retrained_model,
    training.sentiment_ablation,
    training.permutation_importance,
    training.mllib_tree_baseline,
]
FOLD_SUMMARY_SQL = f"""
    SELECT fold, min(trade_date) FILTER (fold_role = 'test') AS test_start, max(trade_date) AS test_end,
        count(*) FILTER (fold_role = 'train') AS train_rows, count(*) FILTER (fold_role = 'test') AS test_rows
    FROM ({FOLD_ROLES}) GROUP BY ALL"""
FOLD_SUMMARY_COLUMNS = ["fold", "test_start", "test_end", "train_rows", "test_rows"]


@pytest.fixture(scope="module")
def trained(spark, sample_dir):
    """Run the boosting queries concurrently on the sample tables and yield a function to get a query's result."""
    pool = ThreadPoolExecutor(4)
    futures = {
        query: pool.submit(query, spark, sample_dir) for query in BOOSTING_QUERIES
    }
    yield lambda query: futures[query].result()
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def last_fold(sample_dir):
    return (
        run_duckdb_sql(f"{FOLD_SUMMARY_SQL} HAVING fold = 5", sample_dir)
        .to_pandas()
        .iloc[0]
    )


def accuracy(predictions):
    """Return accuracy on labelled rows, asserting that every row has a valid probability and a matching prediction."""
    assert predictions.pred_prob.between(0, 1).all()
    assert (predictions.pred_label == (predictions.pred_prob >= 0.5)).all()
    labelled = predictions[predictions.label.isin([0, 1])]
    return (labelled.pred_label == labelled.label).mean()


def test_build_features_and_train(trained, sample_dir):
    summary = trained(training.build_features_and_train)
    expected = run_duckdb_sql(
        f"WITH feature_rows AS (SELECT *, 0 AS row_id FROM ({FEATURE_TABLE})) {FOLD_SUMMARY_SQL}",
        sample_dir,
    )
    assert_same_rows(summary.select(FOLD_SUMMARY_COLUMNS), expected)
    actual = summary.toPandas()
    assert set(actual.feature_count) == {
        run_duckdb_sql(FEATURE_TABLE, sample_dir).num_rows
    }
    assert np.average(actual.accuracy, weights=actual.test_rows) >= 0.56


def test_early_stopping(trained, sample_dir):
    curve = (
        trained(training.train_with_early_stopping).toPandas().sort_values("tree_count")
    )
    _, _, _, validation_fold, test_fold = run_duckdb_sql(
        f"{FOLD_SUMMARY_SQL} ORDER BY fold", sample_dir
    ).to_pylist()
    assert (
        list(curve.tree_count) == list(range(1, len(curve) + 1))
        and curve.valid_loss.is_monotonic_decreasing
    )
    counts = set(zip(curve.train_rows, curve.valid_rows, curve.test_rows))
    assert counts == {
        (
            validation_fold["train_rows"],
            validation_fold["test_rows"],
            test_fold["test_rows"],
        )
    }
    assert curve.valid_loss.iloc[-1] < 0.63 and curve.test_accuracy.iloc[-1] >= 0.62


def test_purged_cross_validation(trained, sample_dir):
    roles = trained(training.purged_cross_validation)
    assert_same_rows(roles.drop("pred_prob"), run_duckdb_sql(PURGED_ROLES, sample_dir))
    test_rows = (
        roles.where("fold_role = 'test'")
        .selectExpr("*", "int(pred_prob >= 0.5) AS pred_label")
        .toPandas()
    )
    assert accuracy(test_rows) >= 0.62 and roles.where(
        "pred_prob IS NOT NULL"
    ).count() == len(test_rows)


def test_training_job(trained, sample_dir):
    report = trained(training.train_direction_model)
    weighted = report.where("class_name = 'weighted'").withColumnRenamed(
        "support", "test_rows"
    )
    assert report.count() == 20
    assert_same_rows(
        weighted.select(FOLD_SUMMARY_COLUMNS),
        run_duckdb_sql(FOLD_SUMMARY_SQL, sample_dir),
    )
    actual = weighted.toPandas()
    np.testing.assert_allclose(actual.recall, actual.accuracy)
    assert np.average(actual.accuracy, weights=actual.test_rows) >= 0.62


def test_retraining_scores_every_row(trained, sample_dir):
    scored = trained(training.retrain_and_rescore)
    expected = run_duckdb_sql(
        "SELECT row_id, symbol, trade_date, label FROM feature_rows", sample_dir
    )
    assert_same_rows(scored.select(expected.column_names), expected)
    assert accuracy(scored.toPandas()) >= 0.68


def test_out_of_fold_predictions_and_backtest(trained, sample_dir):
    predictions = trained(training.walk_forward_predictions)
    test_rows = run_duckdb_sql(
        f"SELECT row_id, fold FROM ({FOLD_ROLES}) WHERE fold_role = 'test'", sample_dir
    )
    assert_same_rows(predictions.select("row_id", "fold"), test_rows)
    signals = predictions.toPandas()
    assert accuracy(signals) >= 0.62

    returns = run_duckdb_sql(
        f"SELECT row_id, day_return FROM ({FINITE_FEATURE_ROWS})", sample_dir
    ).to_pandas()
    signals = signals.merge(returns).sort_values(["symbol", "trade_date", "row_id"])
    signals = signals.drop_duplicates(["symbol", "trade_date"], keep="last")
    signals = signals.assign(
        earned=signals.groupby("symbol").day_return.shift(-1)
    ).dropna(subset="earned")
    curves = (
        trained(training.walk_forward_backtest)
        .toPandas()
        .sort_values(["symbol", "trade_date"])
    )
    np.testing.assert_allclose(
        curves.bh_cum, (1 + signals.earned).groupby(signals.symbol).cumprod()
    )
    np.testing.assert_allclose(
        curves.strat_cum,
        (1 + signals.pred_label * signals.earned).groupby(signals.symbol).cumprod(),
    )


def test_hyperparameter_tuning(trained, sample_dir):
    report = trained(training.tune_direction_model).toPandas().sort_values("log_loss")
    assert list(report.is_best) == [True, False, False, False]
    assert set(report.test_rows) == {
        sum(run_duckdb_sql(FOLD_SUMMARY_SQL, sample_dir)["test_rows"].to_pylist())
    }
    assert report.accuracy.iloc[0] >= 0.64 and report.log_loss.iloc[0] < 0.69


def test_model_promotion(trained, sample_dir, last_fold):
    (result,) = trained(training.promote_retrained_model).collect()
    saved_predictions = run_duckdb_sql(
        f"FROM ({SCORED_ROWS}) WHERE trade_date >= '{last_fold.test_start}'", sample_dir
    ).to_pandas()
    assert (result.train_rows, result.test_rows) == (
        last_fold.train_rows,
        last_fold.test_rows,
    )
    assert result.saved_accuracy == pytest.approx(accuracy(saved_predictions))
    assert result.new_accuracy >= 0.62
    assert result.promoted == (result.new_log_loss < result.saved_log_loss)


def test_sentiment_features_improve_accuracy(trained, last_fold):
    report = trained(training.sentiment_ablation).toPandas().set_index("feature_set")
    assert set(zip(report.train_rows, report.test_rows)) == {
        (last_fold.train_rows, last_fold.test_rows)
    }
    assert report.accuracy["both"] > report.accuracy["technical"]
    assert report.accuracy["both"] >= report.majority_accuracy["both"] + 0.08


def test_permutation_importance_ranks_predictive_features_first(trained):
    report = trained(training.permutation_importance).toPandas().sort_values("place")
    assert list(report.place) == list(range(1, 10))
    assert report.importance.is_monotonic_decreasing and report.base_loss.nunique() == 1
    assert set(report.feature[:3]) == {"pos_avg", "neg_avg", "day_return"}


def test_binned_trees_are_comparable_to_mllib_baseline(trained):
    report = trained(training.mllib_tree_baseline).toPandas().set_index("learner")
    assert report.accuracy["mllib"] >= 0.62
    assert report.log_loss["binned"] <= report.log_loss["mllib"] + 0.02


def test_per_symbol_models(spark, data_dir, sample_dir):
    predictions = training.per_symbol_models(spark, data_dir)
    holdout_sql = """
        SELECT row_id, count(*) FILTER (days_back > days // 6) OVER (PARTITION BY symbol) AS train_rows
        FROM (
            SELECT *, dense_rank() OVER (PARTITION BY symbol ORDER BY trade_date DESC) AS days_back,
                count(DISTINCT trade_date) OVER (PARTITION BY symbol) AS days
            FROM feature_rows WHERE label IN (0, 1)
        )
        QUALIFY days_back <= days // 6"""
    assert_same_rows(
        predictions.select("row_id", "train_rows"),
        run_duckdb_sql(holdout_sql, data_dir),
    )
    assert accuracy(predictions.toPandas()) >= (0.58 if data_dir == sample_dir else 0)


def test_contributions_sum_to_margin(spark, sample_dir):
    contributions = (
        scoring.prediction_contributions(spark, sample_dir).toPandas().groupby("row_id")
    )
    margins = contributions.contribution.sum() + contributions.base_margin.first()
    expected = (
        run_duckdb_sql(SCORED_ROWS, sample_dir)
        .to_pandas()
        .sort_values("row_id")
        .pred_prob
    )
    np.testing.assert_allclose(1 / (1 + np.exp(-margins)), expected, rtol=1e-10)


def test_logistic_baseline_converges(spark, data_dir):
    rows = (
        run_duckdb_sql(FINITE_FEATURE_ROWS, data_dir)
        .to_pandas()
        .query("label in (0, 1)")
        .dropna(subset=list(FEATURES))
    )
    features = rows[list(FEATURES)]
    inputs = (
        (
            (features - features.mean())
            / features.std(ddof=0).where(features.nunique() > 1)
        )
        .fillna(0)
        .assign(intercept=1)
    )
    actual = training.logistic_baseline(spark, data_dir).toPandas().set_index("term")
    weights = actual.coefficient[inputs.columns]
    gradient = inputs.T @ (
        1 / (1 + np.exp(-inputs @ weights)) - rows.label
    ) + weights * (weights.index != "intercept")
    assert set(actual.row_count) == {len(rows)}
    assert gradient.abs().max() < 1e-9


def test_calibration_converges(spark, data_dir):
    actual = (
        evaluation.calibrate_probabilities(spark, data_dir)
        .toPandas()
        .set_index("model_name")
    )
    predictions_by_model = (
        run_duckdb_sql(LABELLED_PREDICTIONS, data_dir).to_pandas().groupby("model_name")
    )
    assert actual.row_count.to_dict() == predictions_by_model.size().to_dict()
    for name, rows in predictions_by_model:
        fit, raw_probs = actual.loc[name], rows.pred_prob.clip(0.001, 0.999)
        log_odds = np.log(raw_probs / (1 - raw_probs))
        calibrated_probs = 1 / (1 + np.exp(-(fit.slope * log_odds + fit.intercept)))
        assert abs((calibrated_probs - rows.label) @ log_odds + fit.slope) < 1e-8
        assert abs((calibrated_probs - rows.label).sum() + fit.intercept) < 1e-8
        losses = [
            -np.log(np.where(rows.label == 1, probs, 1 - probs)).mean()
            for probs in (raw_probs, calibrated_probs)
        ]
        assert [fit.log_loss_before, fit.log_loss_after] == pytest.approx(
            losses, rel=1e-10
        )


def test_distilled_scorer(spark, data_dir, sample_dir):
    scored = sentiment.distill_sentiment_scorer(spark, data_dir)
    roles_sql = f"""
        SELECT DISTINCT headline_id, tone AS teacher_tone, CASE WHEN tone IS NULL THEN 'unlabelled'
            WHEN received_at < TIMESTAMPTZ '2023-10-01 00:00:00+00' THEN 'train' ELSE 'test' END AS data_role
        FROM headline_feed LEFT JOIN (FROM ({EXTERNAL_SCORES}) WHERE scorer = 'tone_a') USING (headline_id)"""
    assert_same_rows(
        scored.select("headline_id", "teacher_tone", "data_role"),
        run_duckdb_sql(roles_sql, data_dir),
    )
    actual = scored.toPandas()
    np.testing.assert_allclose(actual[list(TONES)].sum(axis=1, skipna=False), 1)
    assert (actual[list(TONES)].idxmax(axis=1) == actual.pred_tone).all()
    held_out = actual[actual.data_role == "test"]
    assert (held_out.pred_tone == held_out.teacher_tone).mean() >= (
        0.85 if data_dir == sample_dir else 0
    )


def test_distilled_scorer_can_be_reloaded(spark, sample_dir):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.glob("distilled-scorer-*"))
    scored = sentiment.distill_sentiment_scorer(spark, sample_dir).select(
        "headline_id", *TONES
    )
    (path,) = set(checkpoint_dir.glob("distilled-scorer-*")) - existing_paths

    loaded_scorer = read_lexicon(spark, str(path))
    headlines = with_clean_headline(
        read_table(spark, sample_dir, "headline_feed")
        .select("headline_id", "headline")
        .distinct()
    )
    assert_same_rows(
        with_sentiment(headlines, loaded_scorer).select(scored.columns), scored
    )
    long_text = spark.range(1).selectExpr("repeat('word ', 600) AS headline")
    assert loaded_scorer.with_logits(long_text, "headline").first().tokens_used == 600
