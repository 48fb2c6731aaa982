"""Helpers for reports that show a fixed set of rows for every group."""

import itertools
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_variants(variants: Iterable[Mapping[str, object]]) -> Column:
    """Return a generator column that explodes each row into one row per variant (a column-to-value mapping)."""
    structs = [
        F.struct(*[F.lit(value).alias(name) for name, value in variant.items()])
        for variant in variants
    ]
    return F.inline(F.array(*structs))


def combinations(dimensions: Mapping[str, Iterable]) -> list[dict[str, object]]:
    return [
        dict(zip(dimensions, values))
        for values in itertools.product(*dimensions.values())
    ]


def fill_grid(
    df: DataFrame,
    group_cols: Sequence[str],
    dimensions: Mapping[str, Iterable],
    count_col: str,
) -> DataFrame:
    """Return a row per group and combination of dimensions. Missing cells get a count of 0 and null other measures.

    ``df`` must have one row per group and populated cell, so the grid size bounds the rows collected per group.
    """
    measures = [name for name in df.columns if name not in (*group_cols, *dimensions)]
    entry = F.struct(F.struct(*dimensions), F.struct(*measures))
    return (
        df.groupBy(*group_cols)
        .agg(F.map_from_entries(F.collect_list(entry)).alias("filled"))
        .select(*group_cols, "filled", explode_variants(combinations(dimensions)))
        .withColumn("cell", F.try_element_at("filled", F.struct(*dimensions)))
        .select(*group_cols, *dimensions, "cell.*")
        .fillna({count_col: 0})
    )
