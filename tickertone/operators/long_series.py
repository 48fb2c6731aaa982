"""Indicators for series that are too long for a single task.

Each series is partitioned into fixed-duration time slices. The first pass aggregates every slice into a summary of
its last bars and its EMA coefficients. A scan over the summaries gives the exact initial state of each slice, and
the second pass computes all slices in parallel.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertone.functions.dates import period_number
from tickertone.operators.ema import (
    IDLE_BARS,
    RecurrenceStep,
    ema_step,
    apply_recurrences,
)
from tickertone.operators.indicators import (
    DEFAULT_PERIODS,
    IndicatorPeriods,
    with_indicators,
)
from tickertone.operators.series import INTRADAY, Series
from tickertone.schemas import OHLCV, require_columns

SLICE_LENGTH = timedelta(days=2)
"""Limits a slice to 172,800 one-second bars (about 30 MB), even on a venue that trades 24/7."""


def with_sliced_indicators(
    bars: DataFrame,
    series: Series = INTRADAY,
    periods: IndicatorPeriods = DEFAULT_PERIODS,
    slice_length: timedelta = SLICE_LENGTH,
) -> DataFrame:
    """Compute the same result as ``with_indicators`` for timestamped bars, partitioning each series by time slice."""
    require_columns(bars, [*series.columns, *OHLCV], "price bars")
    sliced_bars = bars.withColumn("slice", period_number(series.time, slice_length))
    slice_series = series.split_by("slice")
    lead_in = _build_warmup_bars(
        _summarize_slices(sliced_bars, slice_series, periods),
        Series(series.keys, "slice"),
        periods,
    )
    return with_indicators(sliced_bars, slice_series, periods, lead_in).drop(
        "slice", IDLE_BARS, "reach"
    )


def _summarize_slices(
    sliced_bars: DataFrame, slice_series: Series, periods: IndicatorPeriods
) -> DataFrame:
    """Aggregate each slice to one row. Its final EMA is ``kept`` times the EMA at its first close, plus ``added``.

    Bars are ordered newest first, starting at ``age`` 0, and each close stores the EMA step to the next close.
    """
    close = F.col("close_price")
    age = F.col("age")
    gap = F.col("gap")
    close_age = F.when(close.isNotNull(), age)
    step = ema_step(F.col("next_close"), gap, periods.ema)
    later_bars = slice_series.backwards.rowsBetween(Window.unboundedPreceding, -1)
    weighted = (
        sliced_bars.withColumn("age", F.row_number().over(slice_series.backwards) - 1)
        .withColumns(
            {
                "gap": close_age - F.max(close_age).over(later_bars),
                "next_close": F.last(close, ignorenulls=True).over(later_bars),
            }
        )
        .withColumn("keep", F.when(gap.isNotNull(), step.keep).otherwise(1.0))
        .withColumn(
            "survives", F.coalesce(F.product("keep").over(later_bars), F.lit(1.0))
        )
    )
    return weighted.groupBy(*slice_series.keys).agg(
        F.count("*").alias("bar_count"),
        F.max_by(close, close_age).alias("first_close"),
        F.max(close_age).alias("first_close_age"),
        F.min(close_age).alias("last_close_age"),
        F.product("keep").alias("kept"),
        F.sum(
            F.when(gap.isNotNull(), step.add * F.col("survives")).otherwise(0.0)
        ).alias("added"),
        F.sort_array(
            F.collect_list(
                F.when(age < periods.look_back, F.struct(slice_series.time, *OHLCV))
            )
        ).alias("tail"),
    )


def _build_warmup_bars(
    summaries: DataFrame, summary_series: Series, periods: IndicatorPeriods
) -> DataFrame:
    """Return the lookback bars preceding each slice, tagged with that slice's number and initial EMA state."""
    end_pos = F.col("end")
    prev_close_pos = F.col("earlier_close")
    last_close_pos = end_pos - F.col("last_close_age")
    # Every slice has at least one bar, so the last N bars fall within the last N slices.
    recent_bars = F.flatten(
        F.collect_list("tail").over(summary_series.trailing(periods.look_back))
    )
    cumulative = summaries.withColumn(
        "end", F.sum("bar_count").over(summary_series.so_far)
    ).withColumns(
        {
            "earlier_close": F.max(last_close_pos).over(summary_series.earlier),
            "tail": F.slice(F.reverse(recent_bars), 1, periods.look_back),
            "next_slice": summary_series.next("slice"),
        }
    )

    first_step = ema_step(
        F.col("first_close"),
        end_pos - F.col("first_close_age") - prev_close_pos,
        periods.ema,
    )
    carry_forward = F.isnull("first_close") & prev_close_pos.isNotNull()
    slice_step = RecurrenceStep(
        F.when(carry_forward, 1.0).otherwise(F.col("kept") * first_step.keep),
        F.when(carry_forward, 0.0).otherwise(
            F.col("kept") * first_step.add + F.col("added")
        ),
    )
    ema_col = f"ema_{periods.ema}"
    return (
        apply_recurrences(cumulative, summary_series, {ema_col: slice_step})
        .filter(F.isnotnull("next_slice"))
        .select(
            *summary_series.keys,
            F.col("next_slice").alias("slice"),
            ema_col,
            (end_pos - F.coalesce(last_close_pos, prev_close_pos, end_pos)).alias(
                IDLE_BARS
            ),
            F.inline("tail"),
        )
    )
