"""Profiling statistics for model features. Null and non-finite values count as missing."""

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertone.functions.aggregates import pearson_corr, sample_std
from tickertone.functions.dates import month_start
from tickertone.functions.numeric import finite
from tickertone.limits import collect_bounded
from tickertone.operators.calendar import get_distinct_dates
from tickertone.operators.running_totals import with_running_totals
from tickertone.schemas import FEATURES, quoted, require_columns
from tickertone.sources.tables import create_local_dataframe

SKETCH_ACCURACY = 10_000
"""Quantile sketches have a relative rank error of at most ``1 / SKETCH_ACCURACY``."""

DRIFT_BINS = 10

_SKETCHES_PER_MERGE = 1024
_GRID_STEPS = 4096


def unpivot_features(
    rows: DataFrame, features: Sequence[str], *keep: Column | str
) -> DataFrame:
    """Return one row per input row and ``feature`` with its ``value``, which is null if missing."""
    require_columns(rows, features, "feature table")
    projected = rows.select(
        *keep, *[finite(name).cast("double").alias(name) for name in features]
    )
    return projected.unpivot(
        projected.columns[: len(keep)], list(features), "feature", "value"
    )


def unpivot_non_null_features(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    return unpivot_features(rows, features).filter(F.isnotnull("value"))


def profile_by_class(rows: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Compute each feature's missing count, range, mean and standard deviation for Down, Up and unlabelled rows."""
    class_name = (
        F.when(F.col("label") == 0, "down")
        .when(F.col("label") == 1, "up")
        .otherwise("unlabelled")
    )
    return (
        unpivot_features(rows, features, class_name.alias("class_name"))
        .groupBy("class_name", "feature")
        .agg(
            F.count("value").alias("value_count"),
            F.count_if(F.isnull("value")).alias("missing_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.avg("value").alias("mean_value"),
            sample_std("value").alias("std_value"),
        )
    )


def pairwise_correlations(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of every column pair in one scan, using rows where both values are present."""
    names = sorted(columns)
    left_indices, right_indices = zip(*itertools.combinations(range(len(names)), 2))
    column_pairs = F.arrays_zip(
        F.lit(list(left_indices)).alias("a"), F.lit(list(right_indices)).alias("b")
    )
    values = F.array(*[finite(name).cast("double") for name in names])
    x, y = F.get("values", "a"), F.get("values", "b")
    return (
        rows.select(values.alias("values"))
        .select("values", F.inline(column_pairs))
        .select(
            "a",
            "b",
            F.when(y.isNotNull(), x).alias("x"),
            F.when(x.isNotNull(), y).alias("y"),
        )
        .groupBy("a", "b")
        .agg(
            F.count("x").alias("pair_count"),
            pearson_corr("x", "y").alias("correlation"),
        )
        .select(
            *[F.get(F.lit(names), side).alias(f"column_{side}") for side in "ab"],
            "pair_count",
            "correlation",
        )
    )


def approximate_bin_edges(
    rows: DataFrame, bins: int, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return the edges that split each feature into approximately equal-frequency bins."""
    quantiles = _approximate_quantiles(
        rows, features, [edge / bins for edge in range(1, bins)]
    )
    edges = quantiles.select(
        "feature", "value_count", F.posexplode("quantiles").alias("index", "edge")
    )
    return edges.select(
        "feature", (F.col("index") + 1).alias("edge_no"), "value_count", "edge"
    )


def _approximate_quantiles(
    rows: DataFrame, features: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Return ``value_count`` and ``quantiles`` per ``feature``, with a relative rank error of at most 0.0005.

    Sketches are merged in two levels so that no single task receives one from every scan task. Each group of tasks
    produces a grid of evenly spaced quantiles, and these grids are weighted by row count and merged into a global grid.
    """
    ranks = F.expr(
        f"array({', '.join(f'{step / _GRID_STEPS!r}D' for step in range(_GRID_STEPS + 1))})"
    )
    grid_points = (
        unpivot_non_null_features(rows, features)
        .withColumn("task_group", F.floor(F.spark_partition_id() / _SKETCHES_PER_MERGE))
        .groupBy("feature", "task_group")
        .agg(
            F.count("*").alias("rows"),
            F.percentile_approx("value", ranks, SKETCH_ACCURACY).alias("grid"),
        )
        .select("feature", "rows", F.posexplode("grid").alias("step", "value"))
        .withColumn("weight", F.when(F.col("step") > 0, F.col("rows")).otherwise(0))
    )
    value_window = Window.partitionBy("feature").orderBy("value", "step", "rows")
    cumulative = grid_points.withColumns(
        {
            "before": F.sum("weight").over(
                value_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "value_count": F.sum(F.col("rows") - F.col("weight")).over(
                Window.partitionBy("feature")
            ),
        }
    )
    step_count = F.expr(
        "int(coalesce((before + weight) DIV value_count - before DIV value_count, 1))"
    )
    quantiles_sql = ", ".join(
        f"grid[{round(probability * _GRID_STEPS)}]" for probability in probabilities
    )
    return (
        cumulative.filter(step_count > 0)
        .groupBy("feature", "value_count")
        .agg(
            F.sort_array(
                F.flatten(F.collect_list(F.array_repeat("value", step_count)))
            ).alias("grid")
        )
        .selectExpr("feature", "value_count", f"array({quantiles_sql}) AS quantiles")
    )


def exact_bin_edges(
    rows: DataFrame, bins: int, features: Sequence[str] = FEATURES
) -> dict[str, list[float]]:
    """For each feature with n values, return the values at rank ``ceil(k * n / bins)`` for k from 1 to ``bins - 1``.

    A quantile sketch first brackets every edge. Values outside the brackets cannot be edges and are counted in bulk,
    so only the few inside the brackets are sorted.
    """
    margin = 10 / SKETCH_ACCURACY
    ranks = [
        min(max(edge / bins + sign * margin, 0.0), 1.0)
        for edge in range(1, bins)
        for sign in (-1, 1)
    ]
    quantiles = _approximate_quantiles(rows, features, ranks).drop("value_count")
    brackets = dict(collect_bounded(quantiles, len(features), "features"))
    if not brackets:
        return {}

    clamped = rows.withColumns(
        {name: _clamp_to_brackets(name, bounds) for name, bounds in brackets.items()}
    )
    counts = (
        unpivot_non_null_features(clamped, list(brackets))
        .groupBy("feature", "value")
        .count()
    )
    ranked = with_running_totals(
        counts, ["feature"], ["value"], {"values": F.col("count")}
    )
    rank = F.expr(f"(edge_no * values_total + {bins - 1}) DIV {bins}")
    edges = (
        ranked.withColumn("edge_no", F.explode(F.sequence(F.lit(1), F.lit(bins - 1))))
        .filter(
            (rank <= F.col("values_so_far"))
            & (rank > F.col("values_so_far") - F.col("count"))
        )
        .groupBy("feature")
        .agg(F.sort_array(F.collect_list("value")))
    )
    return dict(collect_bounded(edges, len(features), "features"))


def _clamp_to_brackets(feature: str, bounds: Sequence[float]) -> Column:
    """Clamp the value up to the next bracket or down to the last one. Ranks inside a bracket are preserved."""
    value = quoted(feature)
    brackets = zip(bounds[::2], bounds[1::2])
    branches = [
        f"WHEN {value} <= {high!r}D THEN greatest({value}, {low!r}D)"
        for low, high in brackets
    ]
    return F.when(
        finite(feature).isNotNull(),
        F.expr(f"CASE {' '.join(branches)} ELSE {bounds[-1]!r}D END"),
    )


def monthly_drift(rows: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Compute the population stability index (PSI) per feature and later month against the first half of the dates."""
    dates = get_distinct_dates(rows)
    in_baseline = F.col("trade_date") < F.lit(
        dates[len(dates) // 2] if dates else None
    ).cast("date")
    edges = exact_bin_edges(rows.filter(in_baseline), DRIFT_BINS, features)

    # The baseline is aggregated as an extra month with a null month_start.
    month = F.when(~in_baseline, month_start("trade_date")).alias("month_start")
    bin_counts = [
        F.sum(F.when(F.col("bin_no") == bin_no, F.col("count")).otherwise(0))
        for bin_no in range(DRIFT_BINS)
    ]
    # Additive smoothing of 0.5 per bin keeps the logarithm finite when a bin is empty.
    proportions = F.array(
        *[(count + 0.5) / (F.sum("count") + DRIFT_BINS / 2) for count in bin_counts]
    )
    histograms = (
        _with_bin_number(unpivot_features(rows, features, month), edges, DRIFT_BINS)
        .groupBy("feature", "month_start", "bin_no")
        .count()
        .groupBy("feature", "month_start")
        .agg(F.sum("count").alias("value_count"), proportions.alias("shares"))
    )
    baseline = F.first("shares").over(
        Window.partitionBy("feature").orderBy(F.asc_nulls_first("month_start"))
    )
    psi_terms = F.zip_with(
        "shares",
        "baseline",
        lambda actual, expected: (actual - expected) * F.log(actual / expected),
    )
    return (
        histograms.withColumn("baseline", baseline)
        .filter(F.isnotnull("month_start"))
        .withColumn("psi", F.aggregate(psi_terms, F.lit(0.0), lambda acc, x: acc + x))
        .select("feature", "month_start", "value_count", "psi")
    )


def _with_bin_number(
    values: DataFrame, edges: Mapping[str, list[float]], bins: int
) -> DataFrame:
    """Add ``bin_no``, the number of edges below each value. Null values and features without edges are dropped."""
    edge_lookup = create_local_dataframe(
        values.sparkSession,
        edges.items(),
        {"feature": "string", "edges": "array<double>"},
    )
    bin_no_sql = " + ".join(f"int(edges[{index}] < value)" for index in range(bins - 1))
    joined = values.filter(F.isnotnull("value")).join(
        F.broadcast(edge_lookup), "feature"
    )
    return joined.withColumn("bin_no", F.expr(bin_no_sql))
