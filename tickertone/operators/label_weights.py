"""Sample weights that stop overlapping labels from overcounting the same return (Lopez de Prado, 2018).

A label with a five-day horizon shares four of its five returns with the next day's label, and a duplicate row shares
all five. Each return is split evenly among its concurrent labels, and a label's *uniqueness* is its mean share.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.operators.folds import filter_labelled
from tickertone.operators.series import DAILY, Series
from tickertone.operators.skew import join_skewed
from tickertone.schemas import require_columns


def with_uniqueness(
    df: DataFrame, series: Series = DAILY, horizon: int = 1
) -> DataFrame:
    """Return the dated, labelled rows with ``uniqueness`` and ``open_labels``, the concurrent label count on that date.

    A label spans the returns that start on its own date and the next ``horizon - 1`` dates, truncated at the end of
    the series. Unlabelled dates count towards the horizon, so include unlabelled rows in the input.

    Labels are counted per date before the shuffle, and two sliding windows over those counts replace an interval
    join. Label pairs are never materialized, however many labels overlap.
    """
    require_columns(df, [*series.columns, "label"], "labelled rows")
    if horizon < 1:
        raise ValueError("a label must span at least one move")
    trailing_window = series.trailing(horizon)
    forward_window = series.window.rowsBetween(0, horizon - 1)
    weights = (
        df.dropna(subset=series.time)
        .groupBy(*series.columns)
        .agg(F.count_if(F.col("label").isin(0, 1)).alias("labels"))
        .withColumn("open_labels", F.sum("labels").over(trailing_window))
        .withColumn(
            "uniqueness",
            F.avg(F.try_divide(F.lit(1.0), "open_labels")).over(forward_window),
        )
        .drop("labels")
    )
    return join_skewed(
        filter_labelled(df).drop("open_labels", "uniqueness"), weights, series.columns
    )
