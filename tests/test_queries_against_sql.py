"""Compare each deterministic query with its reference SQL on the sample and edge-case tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_same_rows, run_duckdb_sql
from tickertone.plans import (
    backtests,
    backtests_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    indicators,
    indicators_sql,
    news,
    news_sql,
    prices,
    prices_sql,
    releases,
    releases_sql,
    scoring,
    scoring_sql,
    sentiment,
    sentiment_sql,
    streams,
    streams_sql,
    studies,
    studies_sql,
    training,
    training_sql,
)

QUERIES_WITH_SQL = [
    (news.load_headlines, news_sql.HEADLINES),
    (news.ingest_news_files, news_sql.FILE_HEADLINES),
    (news.validate_news_files, news_sql.FILE_REPORT),
    (news.feed_to_wide_news, news_sql.WIDE_NEWS),
    (prices.price_range_scan, prices_sql.BARS_IN_RANGE),
    (prices.prices_for_news_span, prices_sql.BARS_IN_NEWS_SPAN),
    (prices.archived_prices_for_news_span, prices_sql.BARS_IN_NEWS_SPAN),
    (prices.archived_price_revisions, prices_sql.BAR_REVISIONS),
    (prices.price_download_requests, prices_sql.DOWNLOAD_REQUESTS),
    (prices.normalize_price_downloads, prices_sql.DOWNLOADED_BARS),
    (prices.upsert_price_downloads, prices_sql.MERGED_BARS),
    (prices.validate_price_bars, prices_sql.BAR_QUALITY_ISSUES),
    (prices.missing_trading_days, prices_sql.TRADING_DAY_GAPS),
    (indicators.technical_indicators, indicators_sql.DAILY_INDICATORS),
    (indicators.intraday_indicators, indicators_sql.INTRADAY_INDICATORS),
    (indicators.weekly_indicators, indicators_sql.WEEKLY_INDICATORS),
    (indicators.returns_and_lags, indicators_sql.ONE_STEP_CHANGES),
    (indicators.ema_by_span, indicators_sql.EMA_BY_SPAN),
    (indicators.sma_by_period, indicators_sql.SMA_BY_PERIOD),
    (indicators.rsi_by_period, indicators_sql.RSI_BY_PERIOD),
    (indicators.atr_by_period, indicators_sql.ATR_BY_PERIOD),
    (sentiment.score_headlines, sentiment_sql.SCORED_HEADLINES),
    (sentiment.score_text_column, sentiment_sql.SCORED_DOCUMENTS),
    (sentiment.outlet_sentiment_in_sql, sentiment_sql.OUTLET_SENTIMENT),
    (sentiment.daily_sentiment, sentiment_sql.DAILY_SENTIMENT),
    (sentiment.daily_sentiment_filled_slots, sentiment_sql.FILLED_SLOT_SENTIMENT),
    (sentiment.rolling_sentiment, sentiment_sql.ROLLING_SENTIMENT),
    (sentiment.sentiment_known_at_close, sentiment_sql.SENTIMENT_AT_CLOSE),
    (sentiment.extreme_headlines, sentiment_sql.TOP_HEADLINES_BY_SENTIMENT),
    (sentiment.resume_headline_scoring, sentiment_sql.SCORE_STORE),
    (sentiment.logits_to_probabilities, sentiment_sql.EXTERNAL_SCORES),
    (sentiment.daily_sentiment_from_logits, sentiment_sql.EXTERNAL_DAILY_SENTIMENT),
    (sentiment.scorer_agreement, sentiment_sql.SCORER_AGREEMENT),
    (features.build_feature_table, features_sql.FEATURE_TABLE),
    (features.point_in_time_features, features_sql.POINT_IN_TIME_FEATURES),
    (features.bucketed_feature_variants, features_sql.FEATURE_VARIANTS),
    (features.market_news_features, features_sql.MARKET_FEATURES),
    (features.refresh_features_incrementally, features_sql.REFRESHED_FEATURES),
    (features.feature_csv_roundtrip, features_sql.FINITE_FEATURE_ROWS),
    (features.duplicate_join_keys, features_sql.DUPLICATE_KEYS),
    (features.feature_row_attrition, features_sql.NEWS_DAY_ATTRITION),
    (features.label_alignment_audit, features_sql.LABEL_ALIGNMENT),
    (training.walk_forward_folds, training_sql.FOLD_ROLES),
    (scoring.score_feature_file, scoring_sql.SCORED_ROWS),
    (scoring.evaluate_saved_model, scoring_sql.SAVED_MODEL_REPORT),
    (scoring.loss_by_tree_count, scoring_sql.STAGED_SCORES),
    (releases.apply_deliveries_and_rescore, releases_sql.SIGNAL_CHANGES),
    (releases.publish_prediction_releases, releases_sql.RELEASE_REPORT),
    (evaluation.prediction_class_report, evaluation_sql.CLASS_REPORT),
    (evaluation.prediction_confusion_counts, evaluation_sql.CONFUSION_COUNTS),
    (evaluation.threshold_sweep, evaluation_sql.ERRORS_BY_THRESHOLD),
    (evaluation.probability_metrics, evaluation_sql.PROBABILITY_SCORES),
    (evaluation.calibration_table, evaluation_sql.CALIBRATION_BINS),
    (evaluation.accuracy_rollup, evaluation_sql.ACCURACY_SUBTOTALS),
    (evaluation.paired_model_comparison, evaluation_sql.PAIRED_OUTCOMES),
    (releases.audit_prediction_release, releases_sql.RELEASE_AUDIT),
    (training.label_uniqueness, training_sql.LABEL_UNIQUENESS),
    (backtests.backtest_equity_curves, backtests_sql.EQUITY_CURVES),
    (backtests.backtest_final_values, backtests_sql.FINAL_VALUES),
    (backtests.score_and_backtest, backtests_sql.SAVED_MODEL_FINAL_VALUES),
    (backtests.backtest_threshold_cost_grid, backtests_sql.THRESHOLD_COST_GRID),
    (backtests.backtest_risk_summary, backtests_sql.RISK_SUMMARY),
    (backtests.backtest_trades, backtests_sql.TRADES),
    (backtests.top_k_portfolio_backtest, backtests_sql.TOP_FIVE_PORTFOLIO),
    (backtests.crossover_backtest, backtests_sql.CROSSOVER_RESULTS),
    (studies.feature_profile, studies_sql.FEATURE_PROFILE),
    (studies.feature_correlations, studies_sql.FEATURE_CORRELATIONS),
    (studies.feature_drift, studies_sql.FEATURE_DRIFT),
    (studies.sentiment_return_lead_lag, studies_sql.LEAD_LAG_CORRELATIONS),
    (studies.sentiment_quintile_returns, studies_sql.QUINTILE_RETURNS),
    (studies.headline_price_reaction, studies_sql.PRICE_REACTIONS),
    (studies.news_event_study, studies_sql.ABNORMAL_RETURNS),
    (streams.stream_daily_sentiment, sentiment_sql.DAILY_SENTIMENT),
    (streams.stream_headline_scoring, streams_sql.STORED_HEADLINES),
    (streams.stream_sliding_sentiment, streams_sql.SLIDING_SENTIMENT),
    (streams.stream_news_bursts, streams_sql.NEWS_BURSTS),
    (streams.stream_daily_bars, streams_sql.BARS_BY_DAY),
    (streams.stream_technical_indicators, indicators_sql.DAILY_INDICATORS),
    (streams.stream_feature_scoring, streams_sql.LATEST_SIGNALS),
    (streams.stream_live_signals, streams_sql.LIVE_SIGNALS),
    (streams.stream_model_monitor, streams_sql.WEEKLY_ACCURACY),
]


@pytest.fixture(scope="module")
def results(spark, sample_dir, odd_dir, request):
    """Run the selected queries concurrently, since Spark planning dominates the runtime on tables this small."""
    data_dirs = {"sample_dir": sample_dir, "odd_dir": odd_dir}
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    runs = [
        (params["query"], data_dirs[params["data_dir"]]) for params in selected_params
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        run: pool.submit(lambda query, data_dir: query(spark, data_dir).toArrow(), *run)
        for run in runs
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "query, sql",
    QUERIES_WITH_SQL,
    ids=[query.__name__ for query, _ in QUERIES_WITH_SQL],
)
def test_query_matches_reference_sql(results, data_dir, query, sql):
    expected = run_duckdb_sql(sql, data_dir)
    assert expected.num_rows > 0
    assert_same_rows(results[query, data_dir].result(), expected)
