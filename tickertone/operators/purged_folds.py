"""Purged cross-validation: train on both sides of the test block without label leakage (López de Prado, 2018).

A row's label is determined over its *horizon*, from ``trade_date`` through ``label_end``. Training rows whose horizon
overlaps those of the test rows are purged. An embargo also excludes the dates immediately after, whose indicators are
still derived from test-period prices.
"""

from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.operators.calendar import count_rows_per_date
from tickertone.operators.folds import FOLD_COUNT, Fold, plan_folds_from_counts
from tickertone.operators.grids import explode_variants
from tickertone.operators.series import DAILY, Series
from tickertone.operators.skew import join_skewed

EMBARGO_DATES = 5
TEST = "test"
PURGED = "purged"
EMBARGOED = "embargoed"
TRAIN = "train"


@dataclass(frozen=True)
class PurgedFold:
    """A block of test dates, the end date of its label horizons, and the end date of the embargo that follows."""

    block: Fold
    span_end: date
    embargo_end: date

    @property
    def role(self) -> Column:
        """Each row's role in this fold: test, purged, embargoed or train.

        A fold excludes a single interval, so the anti-join of horizons against it reduces to a filter with no shuffle.
        """
        excluded_role = (
            F.when(self.block.tests, TEST)
            .when(self._purges, PURGED)
            .when(self._embargoes, EMBARGOED)
        )
        return excluded_role.otherwise(TRAIN)

    @property
    def trains(self) -> Column:
        return ~(self.block.tests | self._purges | self._embargoes).eqNullSafe(True)

    @property
    def _purges(self) -> Column:
        return (F.col("trade_date") <= self.span_end) & (
            F.col("label_end") >= self.block.test_start
        )

    @property
    def _embargoes(self) -> Column:
        return (F.col("trade_date") > self.span_end) & (
            F.col("trade_date") <= self.embargo_end
        )


def with_label_ends(
    df: DataFrame, series: Series = DAILY, horizon: int = 1
) -> DataFrame:
    """Add ``label_end`` to rows with a date: the date ``horizon`` steps later in the series, capped at its last one."""
    if horizon < 0:
        raise ValueError("a horizon cannot be negative")
    dates = df.select(*series.columns).dropna(subset=series.time).distinct()
    label_ends = dates.withColumn(
        "label_end", F.max(series.time).over(series.window.rowsBetween(0, horizon))
    )
    return join_skewed(df.drop("label_end"), label_ends, series.columns)


def plan_purged_folds(
    df: DataFrame, fold_count: int = FOLD_COUNT, embargo: int = EMBARGO_DATES
) -> list[PurgedFold]:
    """Plan folds using the walk-forward test blocks. ``embargo`` is measured in distinct dates across all rows."""
    date_counts = count_rows_per_date(df)
    dates = list(date_counts)
    blocks = plan_folds_from_counts(date_counts, fold_count)
    span_ends = df.agg(
        *[F.max(F.when(block.tests, F.col("label_end"))) for block in blocks]
    ).first()
    embargo_dates = [dates[bisect_right(dates, end) :][:embargo] for end in span_ends]
    return [
        PurgedFold(block, end, max([end, *days]))
        for block, end, days in zip(blocks, span_ends, embargo_dates)
    ]


def with_purged_roles(df: DataFrame, folds: Sequence[PurgedFold]) -> DataFrame:
    """Return one row per input row and fold, with ``fold`` and ``fold_role``."""
    return df.select(
        "*",
        explode_variants(
            {"fold": fold.block.number, "fold_role": fold.role} for fold in folds
        ),
    )
