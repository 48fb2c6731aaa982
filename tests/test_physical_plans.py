"""Test physical plan properties that only affect performance at scale."""

import re

import pytest

from tickertone.models.trees import with_predictions
from tickertone.operators.metrics import classification_report
from tickertone.operators.news import with_clean_headline, explode_headlines
from tickertone.operators.news_files import parse_files, extract_headlines
from tickertone.operators.sentiment import sentiment_by_day, with_sentiment
from tickertone.plans import (
    backtests,
    evaluation,
    indicators,
    prices,
    sentiment,
    studies,
)
from tickertone.plans.inputs import load_saved_model


@pytest.fixture
def plan(capsys):
    def get_plan(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_plan


def test_reshaping_and_scoring_do_not_shuffle(spark, odd, odd_dir, scorer, plan):
    assert not re.search(
        "Exchange|Python|Arrow", plan(explode_headlines(odd("news_days")))
    )
    assert not re.search(
        "Exchange|Python|Arrow", plan(extract_headlines(parse_files(odd("news_files"))))
    )
    assert "Exchange" not in plan(with_sentiment(odd("headline_feed"), scorer))
    assert "Exchange" not in plan(
        with_predictions(odd("feature_rows"), load_saved_model(spark, odd_dir))
    )


def test_daily_sentiment_shuffles_once_after_partial_aggregation(odd, scorer, plan):
    post_shuffle, pre_shuffle = plan(sentiment_by_day(odd("news_days"), scorer)).split(
        "Exchange"
    )
    assert "partial_sum" in pre_shuffle and "ArrowEvalPython" not in post_shuffle


def test_models_run_once_per_row(spark, odd, odd_dir, scorer, plan):
    texts = with_clean_headline(odd("headline_feed").select("headline")).distinct()
    assert (
        plan(with_sentiment(texts, scorer).filter("pos > neg")).count("lexicon_logits(")
        == 1
    )
    report = classification_report(
        with_predictions(
            odd("feature_rows").distinct(), load_saved_model(spark, odd_dir)
        )
    )
    assert plan(report).count("tree_margin(") == 1


def test_indicators_share_one_sort_after_deduplication(spark, odd_dir, plan):
    plan_text = plan(indicators.technical_indicators(spark, odd_dir))
    operators = re.findall(
        r"\b(Exchange|Sort|\w+Aggregate|\w*(?:Python|Arrow)\w*)\b", plan_text
    )
    assert operators == [
        *["ObjectHashAggregate"] * 2,
        "Sort",
        "Exchange",
        "HashAggregate",
        "Exchange",
        "HashAggregate",
    ]


def test_ema_preserves_predicate_pushdown_and_partitioning(spark, odd_dir, plan):
    filtered_df = indicators.technical_indicators(spark, odd_dir).filter("symbol = 'A'")
    assert "EqualTo(symbol,A)" in plan(filtered_df, "formatted")
    assert plan(backtests.crossover_backtest(spark, odd_dir)).count("Exchange") == 2


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, odd_dir, plan):
    scan = plan(prices.price_range_scan(spark, odd_dir), "formatted")
    assert (
        "GreaterThanOrEqual(trade_date,2023-04-03), LessThan(trade_date,2023-12-01)"
        in scan
    )
    pruned_schema = "ReadSchema: struct<bar_id:bigint,symbol:string,trade_date:date,close_price:double>"
    assert pruned_schema in plan(indicators.ema_by_span(spark, odd_dir), "formatted")


@pytest.mark.parametrize(
    "query",
    [
        sentiment.extreme_headlines,
        sentiment.sampled_sentiment_estimate,
        backtests.top_k_portfolio_backtest,
    ],
)
def test_top_k_applies_partial_limit_before_shuffle(spark, odd_dir, plan, query):
    assert re.search("WindowGroupLimit .* Partial", plan(query(spark, odd_dir)))


@pytest.mark.parametrize(
    "query", [backtests.top_k_portfolio_backtest, indicators.intraday_indicators]
)
def test_two_branches_share_one_scan(spark, odd_dir, plan, query):
    df = query(spark, odd_dir)
    df.collect()
    assert plan(df).count("FileScan") == 1


@pytest.mark.parametrize(
    "query",
    [
        studies.headline_price_reaction,
        studies.sentiment_quintile_returns,
        studies.feature_correlations,
        evaluation.probability_metrics,
        evaluation.paired_model_comparison,
        evaluation.threshold_sweep,
        sentiment.sentiment_known_at_close,
        sentiment.scorer_agreement,
        prices.missing_trading_days,
    ],
)
def test_no_cartesian_product_nested_loop_or_single_partition(
    spark, odd_dir, plan, query
):
    assert not re.search(
        "CartesianProduct|NestedLoop|SinglePartition", plan(query(spark, odd_dir))
    )
