"""Check approximate queries against exact results, within each query's error bound."""

import numpy as np
import pytest

from tests.comparison import assert_same_rows, run_duckdb_sql
from tickertone.operators import profiling
from tickertone.plans import evaluation, news, prices, sentiment, studies
from tickertone.plans.evaluation_sql import LABELLED_PREDICTIONS
from tickertone.plans.features_sql import FINITE_FEATURE_ROWS
from tickertone.plans.indicators_sql import ONE_STEP_CHANGES
from tickertone.plans.news_sql import HEADLINES
from tickertone.plans.sentiment_sql import ATTRIBUTED_FEED, MEAN_SCORES
from tickertone.schemas import FEATURES, SENTIMENT_FEATURES


def assert_within_rank_error(estimates, probabilities, values):
    values = np.sort(values)
    ranks = np.asarray(probabilities) * len(values)
    tolerance = 0.001 * len(values) + 1
    assert np.isin(estimates, values).all() and (np.diff(estimates) >= 0).all()
    assert (values.searchsorted(estimates, "left") <= ranks + tolerance).all()
    assert (values.searchsorted(estimates, "right") >= ranks - tolerance).all()


def test_feature_bins(spark, data_dir):
    features_pdf = run_duckdb_sql(FINITE_FEATURE_ROWS, data_dir).to_pandas()
    actual = (
        studies.approx_feature_bins(spark, data_dir)
        .toPandas()
        .sort_values("edge_no")
        .groupby("feature")
    )
    for name in FEATURES:
        edges = actual.get_group(name)
        values = features_pdf[name].dropna()
        assert list(edges.edge_no) == list(range(1, 256)) and set(
            edges.value_count
        ) == {len(values)}
        assert_within_rank_error(edges.edge, edges.edge_no / 256, values)


def test_sketch_merge_weights_uneven_partition_groups_by_row_count(spark, monkeypatch):
    monkeypatch.setattr(profiling, "_SKETCHES_PER_MERGE", 3)
    df = spark.range(0, 200_000, numPartitions=7).selectExpr("double(id) AS x")
    edges = (
        profiling.approximate_bin_edges(df, 256, ["x"])
        .toPandas()
        .sort_values("edge_no")
    )
    assert set(edges.value_count) == {200_000}
    assert_within_rank_error(edges.edge, edges.edge_no / 256, np.arange(200_000))


def test_return_quantiles(spark, data_dir):
    sql = f"SELECT date_trunc('month', trade_date)::DATE AS month, day_return FROM ({ONE_STEP_CHANGES})"
    returns_by_month = (
        run_duckdb_sql(sql, data_dir).to_pandas().dropna().groupby("month").day_return
    )
    actual = (
        prices.approx_return_quantiles(spark, data_dir)
        .toPandas()
        .sort_values("pct")
        .groupby("month_start")
    )
    assert actual.return_count.first().to_dict() == returns_by_month.size().to_dict()
    for month, quantiles in actual:
        assert list(quantiles.pct) == [1, 5, 50, 95, 99]
        assert_within_rank_error(
            quantiles.return_value,
            quantiles.pct / 100,
            returns_by_month.get_group(month),
        )


def test_distinct_headlines(spark, data_dir):
    sql = f"""
        SELECT coalesce(month, 'all') AS period_name, count(*) AS headlines, count(DISTINCT headline) AS texts
        FROM (SELECT strftime(news_date, '%Y-%m') AS month, headline FROM ({HEADLINES}))
        WHERE month IS NOT NULL AND headline <> '' GROUP BY ROLLUP (month)"""
    estimates = news.approx_distinct_headlines(spark, data_dir).toPandas()
    joined = estimates.merge(run_duckdb_sql(sql, data_dir).to_pandas(), "outer")
    assert (joined.headline_count == joined.headlines).all()
    assert (
        abs(joined.distinct_estimate - joined.texts)
        <= np.maximum(2, 0.05 * joined.texts)
    ).all()


def test_sampled_sentiment(spark, data_dir):
    sql = f"""
        SELECT symbol, year(timezone('UTC', published_at)) AS news_year, count(*) AS headline_count, {MEAN_SCORES}
        FROM ({ATTRIBUTED_FEED}) GROUP BY ALL"""
    estimates = sentiment.sampled_sentiment_estimate(spark, data_dir).toArrow()
    assert_same_rows(sentiment.sampled_sentiment_estimate(spark, data_dir), estimates)
    actual = estimates.to_pandas().set_index(["symbol", "news_year"]).sort_index()
    exact = (
        run_duckdb_sql(sql, data_dir)
        .to_pandas()
        .set_index(["symbol", "news_year"])
        .sort_index()
    )
    assert actual.headline_count.to_dict() == exact.headline_count.to_dict()
    assert (
        actual.sample_count == actual.headline_count.clip(upper=400)
    ).all() and actual.headline_count.max() > 400
    errors = (actual - exact)[list(SENTIMENT_FEATURES)].abs().max(axis=1)
    assert (errors <= np.where(actual.headline_count > 400, 0.1, 1e-9)).all()


def test_bootstrap_interval(spark, data_dir):
    sql = f"""
        SELECT model_name, trade_date, count(*) AS n, count(*) FILTER (pred_label = label) AS hits
        FROM ({LABELLED_PREDICTIONS}) GROUP BY ALL"""
    intervals = evaluation.bootstrap_accuracy_interval(spark, data_dir).toArrow()
    assert_same_rows(
        evaluation.bootstrap_accuracy_interval(spark, data_dir), intervals, tolerance=0
    )
    actual = intervals.to_pandas().set_index("model_name")
    counts_by_model = run_duckdb_sql(sql, data_dir).to_pandas().groupby("model_name")
    assert len(actual) == len(counts_by_model)
    for name, days in counts_by_model:
        accuracy = days.hits.sum() / days.n.sum()
        std_error = np.linalg.norm(days.hits - accuracy * days.n) / days.n.sum()
        interval = actual.loc[name]
        assert (interval.row_count, interval.date_count, interval.accuracy) == (
            days.n.sum(),
            len(days),
            accuracy,
        )
        assert interval.lower_bound == pytest.approx(
            accuracy - 1.96 * std_error, abs=0.6 * std_error
        )
        assert interval.upper_bound == pytest.approx(
            accuracy + 1.96 * std_error, abs=0.6 * std_error
        )
