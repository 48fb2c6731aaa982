"""Walk-forward cross-validation: each fold tests on a block of dates and trains on all earlier dates."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.operators.calendar import count_rows_per_date
from tickertone.operators.grids import explode_variants

FOLD_COUNT = 5


@dataclass(frozen=True)
class Fold:
    number: int
    test_start: date
    test_end: date
    train_rows: int
    test_rows: int

    @property
    def trains(self) -> Column:
        return F.col("trade_date") < self.test_start

    @property
    def tests(self) -> Column:
        return F.col("trade_date").between(self.test_start, self.test_end)


def filter_labelled(df: DataFrame) -> DataFrame:
    """Return the rows labelled Down (0) or Up (1)."""
    return df.filter(F.col("label").isin(0, 1))


def plan_folds(df: DataFrame, fold_count: int = FOLD_COUNT) -> list[Fold]:
    """Split the latest distinct dates into equal-sized test blocks. Earlier dates are used only for training.

    Splitting by date rather than by row keeps a date with many instruments out of both sets of the same fold at once.
    """
    return plan_folds_from_counts(count_rows_per_date(df), fold_count)


def plan_folds_from_counts(
    counts_by_date: Mapping[date, int], fold_count: int
) -> list[Fold]:
    """Build folds from per-date row counts, which must be sorted by date."""
    dates = list(counts_by_date)
    counts = list(counts_by_date.values())
    test_size = len(dates) // (fold_count + 1)
    if test_size == 0:
        raise ValueError(
            f"{fold_count} folds need at least {fold_count + 1} dates, but there are {len(dates)}"
        )
    test_starts = range(len(dates) - fold_count * test_size, len(dates), test_size)
    return [
        Fold(
            number,
            dates[start],
            dates[start + test_size - 1],
            sum(counts[:start]),
            sum(counts[start : start + test_size]),
        )
        for number, start in enumerate(test_starts, 1)
    ]


def with_fold_roles(df: DataFrame, folds: Sequence[Fold]) -> DataFrame:
    """Explode each row into one row per fold that uses it, adding ``fold`` and ``fold_role``."""
    roles = [
        {
            "fold": fold.number,
            "fold_role": F.when(fold.trains, "train").when(fold.tests, "test"),
        }
        for fold in folds
    ]
    return df.select("*", explode_variants(roles)).filter(F.isnotnull("fold_role"))


def select_test_rows(df: DataFrame, folds: Sequence[Fold]) -> DataFrame:
    """Return the rows in any fold's test set, with the fold number as ``fold``."""
    test_df = df.filter(
        F.col("trade_date").between(folds[0].test_start, folds[-1].test_end)
    )
    return test_df.withColumn(
        "fold", F.coalesce(*[F.when(fold.tests, fold.number) for fold in folds])
    )


def with_fold_metadata(df: DataFrame, folds: Sequence[Fold]) -> DataFrame:
    """Add ``test_start``, ``test_end`` and ``train_rows`` based on each row's ``fold``."""
    column_types = {"test_start": "date", "test_end": "date", "train_rows": "bigint"}
    return df.withColumns(
        {
            name: F.coalesce(
                *[
                    F.when(F.col("fold") == fold.number, getattr(fold, name))
                    for fold in folds
                ]
            ).cast(dtype)
            for name, dtype in column_types.items()
        }
    )
