"""As-of join: match each row to the nearest earlier or later row of another table.

Both sides are unioned, sorted by time and filled with the nearest match, so no candidate pairs are materialized. The
merge is partitioned by key and time bucket, which spreads a hot key over many tasks, and skewed buckets are salted.
Each bucket's boundary row from the right side is replicated to the buckets within the tolerance.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertone.functions.dates import DAY, MICROSECOND, period_number, shift_timestamp
from tickertone.operators.skew import SALT, KeySalter

TASK_ROWS = 1_000_000


@dataclass(frozen=True)
class AsofLookup:
    """A backward or ``forward`` lookup from a row's time plus ``offset``, limited to ``tolerance``.

    ``values`` maps each output column to a column of the right table.
    """

    values: Mapping[str, str]
    tolerance: timedelta
    forward: bool = False
    allow_equal: bool = True
    offset: timedelta = timedelta(0)

    @property
    def direction(self) -> int:
        """The fill direction of right rows: 1 (forward fill) for a backward lookup, -1 for a forward lookup."""
        return -1 if self.forward else 1


def asof_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    left_time: str,
    right_time: str,
    lookups: Sequence[AsofLookup],
    bucket_size: timedelta = DAY,
    rows_per_task: int = TASK_ROWS,
) -> DataFrame:
    """Add each lookup's values to ``left_df``, or nulls if unmatched. ``right_df`` must be unique by key and time."""
    partition_cols = [*join_keys, "_bucket"]
    bucketed_df = _with_time_bucket(left_df, F.col(left_time), bucket_size)
    salter = KeySalter(bucketed_df, partition_cols, rows_per_task)
    result_df = salter.deal(bucketed_df)
    for lookup in lookups:
        candidates_df = _build_bucket_candidates(
            _with_time_bucket(
                right_df, shift_timestamp(right_time, -lookup.offset), bucket_size
            ),
            partition_cols,
            lookup,
            bucket_size,
        )
        result_df = _merge(
            result_df, salter.copy(candidates_df), [*partition_cols, SALT], lookup
        )
    return result_df.drop("_micros", "_bucket", SALT)


def _with_time_bucket(
    df: DataFrame, timestamp: Column, bucket_size: timedelta
) -> DataFrame:
    return df.withColumns(
        {
            "_micros": F.unix_micros(timestamp),
            "_bucket": period_number(timestamp, bucket_size),
        }
    )


def _build_bucket_candidates(
    right_df: DataFrame,
    partition_cols: Sequence[str],
    lookup: AsofLookup,
    bucket_size: timedelta,
) -> DataFrame:
    """Return each bucket's candidate rows from the right side, packed into the ``_offer`` struct."""
    payload_cols = ["_micros", *lookup.values]
    in_bucket_df = right_df.select(
        *partition_cols,
        "_micros",
        *[F.col(source).alias(name) for name, source in lookup.values.items()],
    )
    num_buckets = max(1, math.ceil(lookup.tolerance / bucket_size))
    first_bucket = F.col("_bucket") + lookup.direction
    last_bucket = F.col("_bucket") + lookup.direction * num_buckets
    boundary_df = (
        in_bucket_df.groupBy(*partition_cols)
        .agg(
            *[
                F.max_by(name, F.col("_micros") * lookup.direction).alias(name)
                for name in payload_cols
            ]
        )
        .withColumn("_bucket", F.explode(F.sequence(first_bucket, last_bucket)))
    )
    return in_bucket_df.unionByName(boundary_df).select(
        *partition_cols, "_micros", F.struct(*payload_cols).alias("_offer")
    )


def _merge(
    left_df: DataFrame,
    candidates_df: DataFrame,
    partition_cols: Sequence[str],
    lookup: AsofLookup,
) -> DataFrame:
    is_left = F.isnull("_offer")
    fill_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(
            F.col("_micros") * lookup.direction,
            is_left if lookup.allow_equal else ~is_left,
        )
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    within_tolerance = (
        F.abs(F.col("_micros") - F.col("_match._micros"))
        <= lookup.tolerance // MICROSECOND
    )
    return (
        left_df.unionByName(candidates_df, allowMissingColumns=True)
        .withColumn("_match", F.last("_offer", ignorenulls=True).over(fill_window))
        .filter(is_left)
        .select(
            *left_df.columns,
            *[
                F.when(within_tolerance, F.col(f"_match.{name}")).alias(name)
                for name in lookup.values
            ],
        )
    )
