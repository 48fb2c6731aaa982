"""Combinatorial purged cross-validation, which yields multiple out-of-sample backtest paths (López de Prado, 2018).

Each combination of test blocks forms a fold that trains on the rows none of them tests, purges or embargoes. Each block
is thus tested by several models. Its n-th test is assigned to *path* n, so every path covers every block exactly once,
and the spread across paths shows how sensitive a backtest is to the choice of training dates.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.operators.grids import explode_variants
from tickertone.operators.purged_folds import EMBARGOED, PURGED, TEST, TRAIN, PurgedFold
from tickertone.operators.series import Series

TEST_BLOCKS_PER_FOLD = 2


@dataclass(frozen=True)
class CombinatorialFold:
    """A combination of purged folds tested by one model, with the backtest path assigned to each."""

    number: int
    parts: tuple[PurgedFold, ...]
    paths: tuple[int, ...]

    @property
    def role(self) -> Column:
        """A row's highest-precedence role across all parts: test, purged, embargoed, then train."""
        roles = F.array(*[part.role for part in self.parts])
        non_train_roles = [
            F.when(F.array_contains(roles, role), role)
            for role in (TEST, PURGED, EMBARGOED)
        ]
        return F.coalesce(*non_train_roles, F.lit(TRAIN))

    @property
    def trains(self) -> Column:
        """Whether ``role`` is ``TRAIN``. Uses only date comparisons, since every fit evaluates it on every row."""
        return reduce(and_, [part.trains for part in self.parts])


def build_combinatorial_folds(
    folds: Sequence[PurgedFold], num_test_blocks: int = TEST_BLOCKS_PER_FOLD
) -> list[CombinatorialFold]:
    """Build a fold per combination of ``num_test_blocks`` blocks. Choosing 2 of 5 gives 10 folds and 4 paths."""
    if not 1 <= num_test_blocks <= len(folds):
        raise ValueError(
            f"between 1 and {len(folds)} blocks can be tested together, not {num_test_blocks}"
        )
    combined_folds, test_counts = [], Counter()
    for fold_no, parts in enumerate(combinations(folds, num_test_blocks), 1):
        test_counts.update(parts)
        combined_folds.append(
            CombinatorialFold(
                fold_no, parts, tuple(test_counts[part] for part in parts)
            )
        )
    return combined_folds


def explode_backtest_paths(
    df: DataFrame, folds: Sequence[CombinatorialFold]
) -> DataFrame:
    """Explode each test row into one row per ``path_no``, with the ``fold`` that scores it. Requires no shuffle."""
    assignments = {}
    for fold in folds:
        for part, path in zip(fold.parts, fold.paths):
            assignments.setdefault(part, []).append(
                F.struct(F.lit(path).alias("path_no"), F.lit(fold.number).alias("fold"))
            )
    row_assignments = F.coalesce(
        *[
            F.when(part.block.tests, F.array(*structs))
            for part, structs in assignments.items()
        ]
    )
    return df.drop("path_no", "fold").select("*", F.inline(row_assignments))


def get_latest_path_signals(
    predictions_df: DataFrame, folds: Sequence[CombinatorialFold], series: Series
) -> DataFrame:
    """Return ``day_return`` and ``pred_label`` from the highest ``row_id`` per series, time and ``path_no``.

    All paths cover the same rows, so their predictions are pivoted to shuffle each day once instead of once per path.
    """
    paths = sorted({path for fold in folds for path in fold.paths})
    path_labels = [
        F.max_by(
            "pred_label", F.when(F.col("path_no") == path_no, F.col("row_id"))
        ).alias(f"_{path_no}")
        for path_no in paths
    ]
    daily_df = predictions_df.groupBy(*series.columns).agg(
        F.max_by("day_return", "row_id").alias("day_return"), *path_labels
    )
    unpivoted_labels = explode_variants(
        {"path_no": path_no, "pred_label": F.col(f"_{path_no}")} for path_no in paths
    )
    return (daily_df.repartition(*series.keys) if series.keys else daily_df).select(
        *series.columns, "day_return", unpivoted_labels
    )
