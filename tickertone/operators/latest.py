"""Deduplicate rows by keeping the latest version of each key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.schemas import quoted


def get_latest_rows(df: DataFrame, keys: Sequence[str], *order_cols: str) -> DataFrame:
    """Return the row with the highest ``order_cols`` for each key. The ordering must have no ties within a key.

    Uses an aggregation rather than a ranking window: partial aggregation emits one row per key per task, so
    heavily duplicated keys do not skew the shuffle.
    """
    value_cols = [quoted(name) for name in df.columns if name not in keys]
    order_sql = ", ".join(map(quoted, order_cols))
    if len(order_cols) == 1:
        # One aggregate per column allows hash aggregation for fixed-width types and pruning of unused columns.
        return df.groupBy(*keys).agg(
            *[F.expr(f"max_by({name}, {order_sql}) AS {name}") for name in value_cols]
        )
    latest_df = df.groupBy(*keys).agg(
        F.expr(
            f"max_by(struct({', '.join(value_cols)}), struct({order_sql})) AS winner"
        )
    )
    return latest_df.select(*keys, "winner.*")
