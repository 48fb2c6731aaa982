"""Exact running totals and ranks within groups of any size."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertone.sources.workspace import materialize


def with_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    measures: Mapping[str, Column],
    materialize_fn: Callable[[DataFrame], DataFrame] = partial(
        materialize, purpose="running-totals"
    ),
) -> DataFrame:
    """For each measure, add the inclusive running total ``<name>_so_far`` and the group total ``<name>_total``.

    A plain window would sort each group in a single task. Instead, the data is range-partitioned into similarly sized
    partitions, each of which is summed independently and offset by the group's total in preceding partitions.
    The partitions are first written out with ``materialize_fn``, because their boundaries are sampled and could change
    on a retry. ``order_by`` must be unique within a group.
    """
    partitioned = df.repartitionByRange(*group_by, *order_by).withColumn(
        "_piece", F.spark_partition_id()
    )
    materialized = materialize_fn(partitioned)

    # Struct equality treats null fields as equal, so the join keeps groups with a null key.
    join_key = F.struct(*group_by, "_piece").alias("_part")
    group_window = Window.partitionBy(*group_by)
    preceding_window = group_window.orderBy("_piece").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        materialized.groupBy(*group_by, "_piece")
        .agg(*[F.sum(measure).alias(name) for name, measure in measures.items()])
        .select(
            join_key,
            *[
                F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(
                    f"{name}_so_far"
                )
                for name in measures
            ],
            *[
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in measures
            ],
        )
    )
    window = (
        Window.partitionBy("_part")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = {
        f"{name}_so_far": F.col(f"{name}_so_far") + F.sum(measure).over(window)
        for name, measure in measures.items()
    }
    return (
        materialized.select("*", join_key)
        .join(offsets, "_part")
        .withColumns(totals)
        .drop("_piece", "_part")
    )
