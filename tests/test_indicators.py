from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tickertone.operators.indicators import (
    IndicatorPeriods,
    compute_complete_indicators,
    ema_table,
    with_indicators,
)
from tickertone.operators.long_series import with_sliced_indicators
from tickertone.operators.prices import get_latest_bars
from tickertone.operators.series import INTRADAY, Series
from tickertone.schemas import BAR_VALUES, INDICATORS, SYMBOL_DAY, MissingColumnsError
from tickertone.sources.tables import create_local_dataframe

FIRST_DAY = date(1969, 12, 1)


def make_bar(index, close):
    high, low = (
        (None, None)
        if close is None
        else (close + 1 + index % 3, close - 1 - index % 2)
    )
    return FIRST_DAY + timedelta(index), close, high, low, close, 1000 + 10 * index


def create_daily_bars_df(spark, **closes_by_symbol):
    rows = [
        (symbol, *make_bar(*indexed_close))
        for symbol, closes in closes_by_symbol.items()
        for indexed_close in enumerate(closes)
    ]
    return create_local_dataframe(spark, rows[::-1], {**SYMBOL_DAY, **BAR_VALUES})


def to_second_bars(bars_df):
    return bars_df.withColumn(
        "bar_time", F.timestamp_seconds(F.unix_date("trade_date"))
    ).drop("trade_date")


def test_indicators_match_hand_computed_values(spark):
    bars_df = create_daily_bars_df(
        spark, A=[100 + 7 * i % 11 + i / 2 for i in range(24)]
    )
    actual = (
        compute_complete_indicators(bars_df)
        .orderBy("trade_date")
        .select(*INDICATORS)
        .collect()
    )
    expected = [
        (-0.030702, 111.890079, 109.65, 54.347826, 6.571429, 1180),
        (0.067873, 113.000974, 110.55, 54.347826, 6.714286, 1190),
        (-0.029661, 113.273524, 110.90, 54.347826, 6.714286, 1200),
        (-0.030568, 112.860156, 111.25, 54.347826, 6.714286, 1210),
        (0.067568, 113.885582, 111.60, 54.347826, 6.857143, 1220),
    ]
    np.testing.assert_allclose(actual, expected, atol=1e-6)


def test_handles_monotonic_flat_short_and_gapped_series(spark):
    rising = [10.0 + i for i in range(60)]
    gapped = [None if i == 25 else close for i, close in enumerate(rising)]
    bars_df = create_daily_bars_df(
        spark,
        up=rising[:22],
        down=rising[21::-1],
        flat=[5.0] * 22,
        short=rising[:19],
        holed=gapped,
    )
    actual_pdf = (
        compute_complete_indicators(bars_df)
        .toPandas()
        .sort_values("trade_date")
        .groupby("symbol")
        .agg(list)
    )
    assert set(actual_pdf.index) == {"up", "down", "holed"}
    assert actual_pdf.rsi_14["up"] == [100] * 3
    assert actual_pdf.rsi_14["down"] == [0] * 3
    assert [(day - FIRST_DAY).days for day in actual_pdf.trade_date["holed"]] == [
        *range(19, 25),
        *range(45, 60),
    ]


def test_ema_forward_fills_nulls_and_decays_across_gap(spark):
    actual = (
        ema_table(create_daily_bars_df(spark, A=[None, 10.0, None, 20.0]), [10])
        .orderBy("trade_date")
        .collect()
    )
    assert [row.ema for row in actual] == [None, 10, 10, pytest.approx(12.135922)]


def test_ema_preserves_state_across_arrow_batches(spark):
    rng = np.random.default_rng(1)
    closes = np.where(rng.random(25_000) < 0.2, np.nan, rng.uniform(1, 100, 25_000))
    closes[5000:10_500] = np.nan
    bars_df = create_daily_bars_df(
        spark, A=[None if np.isnan(close) else close for close in closes]
    )
    actual_pdf = (
        ema_table(bars_df, [2, 5000])
        .toPandas()
        .pivot(index="trade_date", columns="span", values="ema")
    )
    for span in (2, 5000):
        np.testing.assert_allclose(
            actual_pdf[span],
            pd.Series(closes).ewm(span=span, adjust=False).mean(),
            rtol=1e-11,
        )


def test_supports_unkeyed_series_and_custom_periods(spark):
    bars_df = create_daily_bars_df(spark, A=[1.0, 2.0, 4.0, 3.0]).drop("symbol")
    actual = compute_complete_indicators(
        bars_df, Series((), "trade_date"), IndicatorPeriods(ema=3, sma=3, rsi=3, atr=2)
    ).collect()
    assert [(row.ema_3, row.sma_3, row.rsi_3) for row in actual] == [(2.875, 3.0, 75.0)]


def test_indicators_have_no_look_ahead_bias(odd):
    bars_df = get_latest_bars(odd("price_bars"))
    before_cutoff = F.col("trade_date") < date(2023, 11, 1)
    assert_same_rows(
        with_indicators(bars_df.where(before_cutoff)),
        with_indicators(bars_df).where(before_cutoff),
        tolerance=0,
    )


def test_missing_column_error_includes_column_name(spark):
    with pytest.raises(MissingColumnsError, match="volume"):
        with_indicators(create_daily_bars_df(spark, A=[1.0]).drop("volume"))


price_segment_strategy = st.one_of(
    st.lists(st.floats(1, 100), min_size=1, max_size=30),
    st.lists(st.none(), max_size=25),
)


@given(st.lists(price_segment_strategy, min_size=2, max_size=6), st.integers(1, 30))
@example(
    [[None] * 9, [5.0, 7.0], [None] * 30, [float(i % 7 + 1) for i in range(45)]], 4
)
def test_sliced_indicators_match_unsliced(spark, segments, slice_seconds):
    closes = [3.0, *(close for segment in segments for close in segment)]
    bars_df = to_second_bars(create_daily_bars_df(spark, A=closes[1:], B=closes[::-1]))
    sliced_df = with_sliced_indicators(
        bars_df, slice_length=timedelta(seconds=slice_seconds)
    )
    assert_same_rows(sliced_df, with_indicators(bars_df, INTRADAY), tolerance=1e-12)


def test_long_series_is_distributed_across_partitions(spark):
    value_columns = {
        name: (F.col("id") % 7).cast(data_type)
        for name, data_type in BAR_VALUES.items()
    }
    key_columns = {
        "symbol": F.lit("hot"),
        "bar_time": F.timestamp_seconds(600 * F.col("id")),
    }
    bars_df = spark.range(200_000).withColumns(key_columns | value_columns)
    partition_counts = (
        with_sliced_indicators(bars_df)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert max(row["count"] for row in partition_counts) < 200_000 * 0.7
