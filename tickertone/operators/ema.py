"""Recursive exponential moving averages over the full history of each series.

A window function cannot reference its own previous output. Windows therefore compute each row's coefficients for the
recurrence ``level = keep * level + add``, and an array fold applies them sequentially within each series.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.operators.series import Series
from tickertone.schemas import quoted

IDLE_BARS = "idle_bars"
"""Number of rows since the last non-null close. This and the EMA value are the only state needed to resume."""

_BLOCK_ROWS = 32
_BLOCK_LEVELS = 3


class RecurrenceStep(NamedTuple):
    """Coefficients of ``level = keep * level + add``. A ``keep`` of 0 resets the level to ``add``, even if null."""

    keep: Column
    add: Column


def ema_step(value: Column, gap: Column, span: int) -> RecurrenceStep:
    """Return the EMA step for a value ``gap`` rows after the previous one. A null gap marks the first value.

    The previous level also decays over null rows, so a value that follows missing data gets more weight.
    """
    alpha = 2 / (span + 1)
    decay = F.coalesce(F.pow(F.lit(1 - alpha), gap), F.lit(0.0))
    return RecurrenceStep(decay / (decay + alpha), value * (alpha / (decay + alpha)))


def apply_recurrences(
    df: DataFrame,
    series: Series,
    steps: Mapping[str, RecurrenceStep],
    drop: Sequence[str] = (),
) -> DataFrame:
    """Add or replace one column per recurrence and remove the helper columns listed in ``drop``.

    The first step of each series must reset the level. Each series is collected into one array, so its size must be
    bounded by the calendar or by slicing. After a window over ``series`` this adds no shuffle, and filters on the
    series keys can be pushed down through it.
    """
    passthrough_cols = [name for name in df.columns if name not in (*steps, *drop)]
    value_cols = [quoted(name) for name in passthrough_cols if name not in series.keys]
    step_cols = [
        value.alias(f"_{field}_{name}")
        for name, step in steps.items()
        for field, value in step._asdict().items()
    ]

    def compare_by_time(left: Column, right: Column) -> Column:
        return F.when(left[series.time] < right[series.time], -1).otherwise(1)

    packed = df.select(*series.keys, F.struct(*value_cols, *step_cols).alias("_row"))
    collected = packed.groupBy(*series.keys).agg(
        F.array_sort(F.collect_list("_row"), compare_by_time).alias("_rows")
    )
    levels_sql = ", ".join(
        _levels(name, "0", "size(_rows)", "double(NULL)", _BLOCK_LEVELS)
        for name in steps
    )
    unpacked = collected.selectExpr(
        *series.keys,
        f"inline(arrays_zip(_rows, {levels_sql})) AS (_row, {', '.join(steps)})",
    )
    return unpacked.selectExpr(
        *[
            name if name in series.keys else f"_row.{quoted(name)}"
            for name in passthrough_cols
        ],
        *steps,
    )


def _levels(name: str, start: str, end: str, initial_level: str, depth: int) -> str:
    """Build the SQL that evaluates the recurrence over rows ``[start, end)``, starting from ``initial_level``.

    Appending to an array copies it, so rows are folded in nested blocks. Each block starts from the last level of
    the previous block, which keeps the arithmetic identical to a sequential loop.
    """
    if depth == 0:
        keep = f"_rows[{start}]._keep_{name}"
        add = f"_rows[{start}]._add_{name}"
        return f"array(IF({keep} = 0, {add}, {keep} * {initial_level} + {add}))"
    block_start = f"first_{depth}"
    acc = f"done_{depth}"
    block_size = _BLOCK_ROWS ** (depth - 1)
    block_sql = _levels(
        name,
        block_start,
        f"least({block_start} + {block_size}, size(_rows))",
        f"element_at({acc}, -1)",
        depth - 1,
    )
    return (
        f"aggregate(IF({start} < {end}, sequence({start}, {end} - 1, {block_size}), array()), array({initial_level}),"
        f" ({acc}, {block_start}) -> concat({acc}, {block_sql}), {acc} -> slice({acc}, 2, size({acc}) - 1))"
    )


def with_ema(
    bars: DataFrame, series: Series, spans: Mapping[str, int], resume: bool = False
) -> DataFrame:
    """Add an EMA of the close for each column name and span in ``spans``, plus ``idle_bars``.

    Each EMA is null before the first close, is seeded with that close and is carried forward over null closes.
    With ``resume``, the columns must already exist: rows with a non-null ``idle_bars`` were computed earlier, and
    the rest of the series continues from their state.
    """
    if not resume:
        bars = bars.withColumns(
            dict.fromkeys([*spans, IDLE_BARS], F.lit(None).cast("int"))
        )
    close = F.col("close_price")
    position = F.col("_position")
    prev_close_pos = F.col("_last_seen")
    is_precomputed = F.isnotnull(IDLE_BARS)
    # Position of the latest close: recovered from saved state if present, otherwise this row if it has a close.
    close_pos = F.when(
        F.isnotnull(next(iter(spans))), position - F.col(IDLE_BARS)
    ).when(close.isNotNull(), position)
    carry_forward = close.isNull() & prev_close_pos.isNotNull()

    steps = {}
    for name, span in spans.items():
        keep, add = ema_step(close, position - prev_close_pos, span)
        steps[name] = RecurrenceStep(
            F.when(is_precomputed, 0.0).when(carry_forward, 1.0).otherwise(keep),
            F.when(is_precomputed, F.col(name)).when(carry_forward, 0.0).otherwise(add),
        )
    indexed = bars.withColumn(
        "_position", F.row_number().over(series.window).cast("bigint")
    )
    indexed = indexed.withColumn("_last_seen", F.max(close_pos).over(series.earlier))
    with_idle_bars = indexed.withColumn(
        "_idle", position - F.coalesce(close_pos, prev_close_pos, position)
    )
    ema_df = apply_recurrences(
        with_idle_bars, series, steps, drop=["_position", "_last_seen", IDLE_BARS]
    )
    return ema_df.withColumnRenamed("_idle", IDLE_BARS)
