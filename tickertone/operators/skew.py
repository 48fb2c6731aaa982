"""Data skew mitigation for hot keys whose rows cannot be pre-aggregated."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.limits import collect_bounded
from tickertone.sources.tables import create_local_dataframe

SALT = "_salt"
MAX_HOT_KEYS = 1_000_000


def join_skewed(
    rows: DataFrame, aggregated_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed rows to an aggregate with one row per key. The join is null-safe.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a shuffle,
    which an aggregate on the join keys does not. Joining on a struct of the keys forces that shuffle.
    """
    join_key = F.struct(*keys)
    return (
        rows.withColumn("_key", join_key)
        .join(aggregated_df.withColumn("_key", join_key).drop(*keys), "_key", how)
        .drop("_key")
    )


class KeySalter:
    """Salts keys with more than ``task_rows`` rows into buckets of about that size, numbered in the ``SALT`` column.

    Intended for windows and grouped functions, which AQE cannot split. Detecting hot keys costs one count
    aggregation. There is at most one hot key per ``task_rows`` rows, and their number is checked before broadcasting.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], task_rows: int):
        hot_keys_df = rows.groupBy(*keys).count().filter(F.col("count") > task_rows)
        hot_key_counts = collect_bounded(
            hot_keys_df, MAX_HOT_KEYS, f"keys with over {task_rows:,} rows"
        )
        self.hot_keys = [row[:-1] for row in hot_key_counts]
        self._keys = list(keys)
        self._schema = {**dict(hot_keys_df.dtypes[:-1]), "_parts": "int"}
        self._parts = [
            (*row[:-1], math.ceil(row[-1] / task_rows)) for row in hot_key_counts
        ]

    def deal(self, rows: DataFrame) -> DataFrame:
        """Assign each row to one salt bucket of its key by hashing its values, so retries are deterministic."""
        if not self.hot_keys:
            return rows.withColumn(SALT, F.lit(0))
        return self._with_parts(rows).select(
            *rows.columns, F.pmod(F.hash(*rows.columns), "_parts").alias(SALT)
        )

    def copy(self, rows: DataFrame) -> DataFrame:
        """Replicate each row across all salt buckets of its key."""
        if not self.hot_keys:
            return rows.withColumn(SALT, F.lit(0))
        return self._with_parts(rows).select(
            *rows.columns, F.expr(f"explode(sequence(0, _parts - 1)) AS {SALT}")
        )

    def _with_parts(self, rows: DataFrame) -> DataFrame:
        bucket_counts = create_local_dataframe(
            rows.sparkSession, self._parts, self._schema
        )
        return rows.join(F.broadcast(bucket_counts), self._keys, "left").fillna(
            {"_parts": 1}
        )
