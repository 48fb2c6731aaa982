"""Tests for abnormal returns around strong-sentiment news, using synthetic prices and scores."""

import re
from datetime import date, timedelta

import numpy as np
import pytest

from tickertone.operators.event_study import compute_abnormal_returns
from tickertone.schemas import SYMBOL_DAY
from tickertone.sources.tables import create_local_dataframe

DAYS = [date(2023, 1, 1) + timedelta(2 * index) for index in range(160)]
OWN, MARKET = np.random.default_rng(1).uniform(90, 110, (2, len(DAYS)))
NEWS_SCHEMA = {
    "symbol": "string",
    "news_date": "date",
    "pos_avg": "double",
    "neg_avg": "double",
}


@pytest.fixture
def bars(spark):
    closes = {"A": OWN, "M": MARKET, None: OWN}
    rows = [
        (symbol, day, float(close))
        for symbol in closes
        for day, close in zip(DAYS, closes[symbol])
    ]
    return create_local_dataframe(
        spark, [*rows, ("A", None, None)], {**SYMBOL_DAY, "close_price": "double"}
    )


def test_event_windows_are_unaffected_by_other_news(spark, bars):
    full_window_indices = [26, 27, 140, 140, 154]
    event_keys = [("A", DAYS[index]) for index in (0, 25, *full_window_indices, 155)]
    event_keys += [
        ("A", DAYS[60] + timedelta(1)),
        ("A", None),
        (None, DAYS[60]),
        ("M", DAYS[60]),
        ("B", DAYS[60]),
    ]
    non_event_rows = [("A", DAYS[70], 0.3, 0.1), ("A", DAYS[71], None, 0.9)]
    sentiment_df = create_local_dataframe(
        spark, [(*key, 0.9, 0.1) for key in event_keys] + non_event_rows, NEWS_SCHEMA
    )
    actual = sorted(compute_abnormal_returns(sentiment_df, bars, "M").collect())

    assert [row[:3] for row in actual] == [
        ("A", DAYS[index], 0.8) for index in full_window_indices
    ]
    stock_returns, market_returns = (
        closes[1:] / closes[:-1] - 1 for closes in (OWN, MARKET)
    )
    for row, index in zip(actual, full_window_indices):
        estimation_window = slice(max(index - 126, 0), index - 6)
        beta, alpha = np.polyfit(
            market_returns[estimation_window], stock_returns[estimation_window], 1
        )
        residuals = (stock_returns - alpha - beta * market_returns)[
            index - 6 : index + 5
        ]
        assert row[3:] == pytest.approx(
            (
                len(stock_returns[estimation_window]),
                alpha,
                beta,
                sum(residuals[:5]),
                residuals[5],
                sum(residuals[6:]),
            )
        )
    assert compute_abnormal_returns(sentiment_df.limit(0), bars, "M").isEmpty()
    assert compute_abnormal_returns(sentiment_df, bars.limit(0), "M").isEmpty()


def test_query_plan_selects_events_before_regression(spark, bars, capsys):
    compute_abnormal_returns(
        create_local_dataframe(spark, [("A", DAYS[60], 0.9, 0.1)], NEWS_SCHEMA),
        bars,
        "M",
    ).explain()
    downstream_plan, upstream_plan = re.split(
        r"Window .*regr_slope.*", capsys.readouterr().out
    )
    assert "Join" not in downstream_plan and "net_sentiment" in upstream_plan
