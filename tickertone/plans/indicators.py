"""Queries that compute technical indicators."""

from pyspark.sql import DataFrame, SparkSession

from tickertone.functions.dates import week_start
from tickertone.operators import indicators
from tickertone.operators.long_series import with_sliced_indicators
from tickertone.operators.prices import resample
from tickertone.operators.series import DAILY, WEEKLY
from tickertone.plans.inputs import read_daily_bars, read_intraday_bars


def technical_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return, EMA, SMA, RSI, ATR and lagged volume, keeping daily bars where all six are defined."""
    return indicators.compute_complete_indicators(read_daily_bars(spark, data_dir))


def intraday_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six indicators on one-second bars, splitting each instrument's series across tasks."""
    return with_sliced_indicators(read_intraday_bars(spark, data_dir)).filter(
        indicators.DEFAULT_PERIODS.complete
    )


def weekly_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample to weekly bars (Monday to Sunday) and add the six indicators, null where undefined."""
    weekly_bars = resample(
        read_daily_bars(spark, data_dir),
        DAILY,
        week_start("trade_date").alias("week_start"),
    )
    return indicators.with_indicators(weekly_bars, WEEKLY)


def returns_and_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-step changes, lagged volume, next return and next-day direction for each daily bar."""
    return indicators.compute_one_step_changes(read_daily_bars(spark, data_dir))


def ema_by_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages of the close over the full history for spans of 10, 50 and 200."""
    return indicators.ema_table(read_daily_bars(spark, data_dir), spans=(10, 50, 200))


def sma_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute simple moving averages of the close over 20, 50 and 200 bars, using full windows only."""
    return indicators.sma_table(read_daily_bars(spark, data_dir), periods=(20, 50, 200))


def rsi_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relative strength index, average gain and average loss over 7, 14 and 28 bars."""
    return indicators.rsi_table(read_daily_bars(spark, data_dir), periods=(7, 14, 28))


def atr_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the true range and its simple moving average over 7, 14 and 28 bars."""
    return indicators.atr_table(read_daily_bars(spark, data_dir), periods=(7, 14, 28))
