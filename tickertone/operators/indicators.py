"""Technical indicators. Periods count rows, not days, and all windows share one shuffle and one sort."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.operators.ema import IDLE_BARS, with_ema
from tickertone.operators.series import DAILY, Series
from tickertone.schemas import OHLCV, require_columns


@dataclass(frozen=True)
class IndicatorPeriods:
    """Periods of the moving-average indicators. Each period is part of its output column name."""

    ema: int = 10
    sma: int = 20
    rsi: int = 14
    atr: int = 14

    @property
    def columns(self) -> list[str]:
        average_cols = [
            f"ema_{self.ema}",
            f"sma_{self.sma}",
            f"rsi_{self.rsi}",
            f"atr_{self.atr}",
        ]
        return ["day_return", *average_cols, "volume_lag1"]

    @property
    def look_back(self) -> int:
        """Number of preceding bars needed to fill all rolling windows."""
        return max(self.sma - 1, self.rsi, self.atr)

    @property
    def complete(self) -> Column:
        """Whether all six indicators are non-null."""
        return F.least(*map(F.isnotnull, self.columns))


DEFAULT_PERIODS = IndicatorPeriods()


def simple_return(series: Series) -> Column:
    """Compute the close-to-close return, which is null on the first bar and after a zero close."""
    return F.try_divide("close_price", series.previous("close_price")) - 1


def closes_higher_next(series: Series) -> Column:
    """Return 1 if the next bar closes above this one, 0 if not, and null if either close is missing."""
    return (series.next("close_price") > F.col("close_price")).cast("int")


def full_window_mean(col_name: str, series: Series, period: int) -> Column:
    """Return the rolling mean over ``period`` rows, or null if there are fewer than ``period`` non-null values."""
    window = series.trailing(period)
    return F.when(
        F.count(col_name).over(window) == period, F.sum(col_name).over(window) / period
    )


def relative_strength_index(gain: Column, loss: Column) -> Column:
    """Return the RSI: 100 with only gains, 0 with only losses and null with neither."""
    return 100 * F.try_divide(gain, gain + loss)


def with_indicators(
    bars: DataFrame,
    series: Series = DAILY,
    periods: IndicatorPeriods = DEFAULT_PERIODS,
    lead_in: DataFrame | None = None,
) -> DataFrame:
    """Add return, EMA, SMA, RSI, ATR and lagged volume to deduplicated bars. No row or column is dropped.

    To resume existing series, pass the preceding ``periods.look_back`` bars of each as ``lead_in``, with the
    EMA and ``idle_bars`` of the last of those bars. The result then also includes ``idle_bars`` and
    ``reach``, the time of the earliest bar in each row's lookback window.
    """
    require_columns(bars, [*series.columns, *OHLCV], "price bars")
    _, ema_col, sma_col, rsi_col, atr_col, _ = periods.columns
    resume = lead_in is not None
    all_bars = (
        bars.withColumn("_own", F.lit(True)).unionByName(
            lead_in, allowMissingColumns=True
        )
        if resume
        else bars
    )
    rolling_df = _with_bar_changes(all_bars, series).withColumns(
        {
            sma_col: full_window_mean("close_price", series, periods.sma),
            rsi_col: relative_strength_index(
                full_window_mean("gain", series, periods.rsi),
                full_window_mean("loss", series, periods.rsi),
            ),
            atr_col: full_window_mean("true_range", series, periods.atr),
        }
    )
    if resume:
        rolling_df = rolling_df.withColumn(
            "reach", F.min(series.time).over(series.trailing(periods.look_back + 1))
        )
    ema_df = with_ema(
        rolling_df.drop("close_change", "gain", "loss", "true_range"),
        series,
        {ema_col: periods.ema},
        resume,
    )
    if resume:
        return ema_df.filter("_own").select(
            *bars.columns, *periods.columns, IDLE_BARS, "reach"
        )
    return ema_df.select(*bars.columns, *periods.columns)


def compute_complete_indicators(
    bars: DataFrame, series: Series = DAILY, periods: IndicatorPeriods = DEFAULT_PERIODS
) -> DataFrame:
    """Compute indicators and keep the bars with all six. Dropped bars, such as the warm-up, still affect later values."""
    return with_indicators(bars, series, periods).filter(periods.complete)


def compute_one_step_changes(bars: DataFrame, series: Series = DAILY) -> DataFrame:
    """Compute each daily bar's changes from the previous bar, plus the next bar's return and direction."""
    return _with_bar_changes(bars, series).select(
        *series.columns,
        F.datediff(series.time, series.previous(series.time)).alias("gap_days"),
        "close_change",
        "day_return",
        "volume_lag1",
        series.next("day_return").alias("return_next"),
        closes_higher_next(series).alias("next_up"),
    )


def ema_table(
    bars: DataFrame, spans: Sequence[int], series: Series = DAILY
) -> DataFrame:
    """Return one row per bar and span with the exponential moving average of the close."""
    ema_df = with_ema(
        bars.select(*series.columns, "close_price"),
        series,
        {f"ema_{span}": span for span in spans},
    )
    return _unpivot_by_parameter(
        ema_df, series, "span", {span: {"ema": F.col(f"ema_{span}")} for span in spans}
    )


def sma_table(
    bars: DataFrame, periods: Sequence[int], series: Series = DAILY
) -> DataFrame:
    """Return one row per bar and period with the simple moving average of the close."""
    means = {
        period: {"sma": full_window_mean("close_price", series, period)}
        for period in periods
    }
    return _unpivot_by_parameter(bars, series, "period", means)


def rsi_table(
    bars: DataFrame, periods: Sequence[int], series: Series = DAILY
) -> DataFrame:
    """Return one row per bar and period with the simple average gain and loss and the resulting RSI."""
    means = {
        period: {
            "avg_gain": full_window_mean("gain", series, period),
            "avg_loss": full_window_mean("loss", series, period),
        }
        for period in periods
    }
    long_df = _unpivot_by_parameter(
        _with_bar_changes(bars, series), series, "period", means
    )
    return long_df.withColumn(
        "rsi", relative_strength_index(F.col("avg_gain"), F.col("avg_loss"))
    )


def atr_table(
    bars: DataFrame, periods: Sequence[int], series: Series = DAILY
) -> DataFrame:
    """Return one row per bar and period with the true range and its simple moving average."""
    means = {
        period: {
            "true_range": F.col("true_range"),
            "atr": full_window_mean("true_range", series, period),
        }
        for period in periods
    }
    return _unpivot_by_parameter(
        _with_bar_changes(bars, series), series, "period", means
    )


def _with_bar_changes(bars: DataFrame, series: Series) -> DataFrame:
    """Add the columns that depend on the previous bar."""
    high, low, close, prev_close = map(
        F.col, ("high_price", "low_price", "close_price", "_previous_close")
    )
    change = close - prev_close
    lagged = bars.withColumns(
        {
            "_previous_close": series.previous(close),
            "volume_lag1": series.previous("volume").cast("double"),
        }
    )
    return lagged.withColumns(
        {
            "close_change": change,
            "day_return": F.try_divide(close, prev_close) - 1,
            "gain": F.when(change > 0, change).when(change.isNotNull(), 0.0),
            "loss": F.when(change < 0, -change).when(change.isNotNull(), 0.0),
            "true_range": F.greatest(
                high - low, F.abs(high - prev_close), F.abs(low - prev_close)
            ),
        }
    ).drop("_previous_close")


def _unpivot_by_parameter(
    bars: DataFrame,
    series: Series,
    param_name: str,
    exprs_by_value: Mapping[int, Mapping[str, Column]],
) -> DataFrame:
    """Evaluate the expressions for all parameter values in one projection, then unpivot to one row per value."""
    variants = [
        F.struct(
            F.lit(value).alias(param_name),
            *[expr.alias(name) for name, expr in columns.items()],
        )
        for value, columns in exprs_by_value.items()
    ]
    wide_df = bars.select(*series.columns, F.array(*variants).alias("variants"))
    return wide_df.select(*series.columns, F.inline_outer("variants"))
