"""Feature binning by exact quantiles, so that models do not depend on how their input is partitioned.

For a feature with n non-missing values, the bin edges are at ranks ``ceil(k * n / bins)``, for k = 1 to ``bins - 1``.
"""

import sys
from collections.abc import Collection, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.limits import collect_bounded
from tickertone.models.trees import FeatureValues, Node, feature_arrays, feature_columns
from tickertone.operators.running_totals import with_running_totals
from tickertone.schemas import to_ddl, require_columns
from tickertone.sources.workspace import RollingCheckpoint

_COMBINED_BATCH_ROWS = 250_000


class Binning:
    """Maps features to binned columns for training, and splits on those columns back to splits on raw features.

    Spark ML's trees reject missing values, so these get a bin above all others. Each feature with missing values
    also gets a second column with that bin below all others, which lets a split send them in either direction.
    """

    def __init__(self, edges: Mapping[str, Sequence[float]], nullable: Collection[str]):
        self.features = tuple(edges)
        self._edges = {
            name: np.unique(np.array(values, np.float64))
            for name, values in edges.items()
        }
        self._columns = [(name, False) for name in edges] + [
            (name, True) for name in edges if name in nullable
        ]
        self.width = max(map(len, self._edges.values()), default=0) + 2

    @classmethod
    def of_arrays(cls, values: FeatureValues, num_bins: int) -> "Binning":
        edges = {}
        for name, column in values.items():
            valid = np.sort(column[~np.isnan(column)])
            edges[name] = (
                valid[(np.arange(1, num_bins) * len(valid) - 1) // num_bins]
                if len(valid)
                else valid
            )
        return cls(
            edges, [name for name, column in values.items() if np.isnan(column).any()]
        )

    def apply(self, values: FeatureValues) -> np.ndarray:
        """Return bin indices, one row per input row. Bins for non-missing values start at 1."""
        columns = []
        for name, missing_left in self._columns:
            edges = self._edges[name]
            missing_bin = 0 if missing_left else len(edges) + 2
            columns.append(
                np.where(
                    np.isnan(values[name]),
                    missing_bin,
                    edges.searchsorted(values[name], "right") + 1,
                )
            )
        return np.stack(columns, axis=1)

    def compact(self, values: FeatureValues) -> np.ndarray:
        """Return unsigned bin indices below ``width``, one row per feature. Bin 0 is reserved for missing values."""
        bins = [
            (edges.searchsorted(values[n], "right") + 1) * ~np.isnan(values[n])
            for n, edges in self._edges.items()
        ]
        return np.array(bins, np.min_scalar_type(self.width))

    def column(self, feature: str, missing_left: bool) -> int:
        return self._columns.index((feature, missing_left))

    def as_column(self) -> Column:
        """Return an array column of each row's bin indices."""

        @F.arrow_udf("array<double>")
        def bin_numbers(*arrays: pa.Array) -> pa.Array:
            bins = self.apply(feature_arrays(self.features, arrays))
            return pa.ListArray.from_arrays(
                np.arange(len(bins) + 1) * bins.shape[1],
                bins.ravel().astype(np.float64),
            )

        return bin_numbers(*feature_columns(self.features))

    def split(
        self, column: int, threshold: float, left_rows: int, right_rows: int
    ) -> Node:
        """Build a node sending bins up to ``threshold`` left. Missing values unseen in training follow the majority."""
        name, missing_left = self._columns[column]
        if (name, True) not in self._columns:
            missing_left = left_rows >= right_rows
        lower_bounds = [
            -sys.float_info.max,
            *self._edges[name].tolist(),
            sys.float_info.max,
        ]
        return Node(
            name,
            lower_bounds[int(threshold)],
            missing_left,
            cover=left_rows + right_rows,
        )


def compute_exact_bin_edges(
    df: DataFrame, features: Sequence[str], subsets: Sequence[tuple[Column, int]]
) -> list[dict[str, list[float]]]:
    """Compute each feature's bin edges for each subset, given as a (filter condition, bin count) pair.

    All subsets share one distributed sort of the distinct values; only the edges are collected to the driver.
    """
    subset_cols = [f"subset_{idx}" for idx in range(len(subsets))]
    require_columns(df, features, "feature table")
    flags = [
        condition.eqNullSafe(True).alias(name)
        for name, (condition, _) in zip(subset_cols, subsets)
    ]
    schema = to_ddl(
        {"feature": "bigint", "value": "double", **dict.fromkeys(subset_cols, "bigint")}
    )
    partial_counts_df = df.select(*feature_columns(features), *flags).mapInArrow(
        partial(_value_counts, features, subset_cols), schema
    )
    counts_df = partial_counts_df.groupBy("feature", "value").agg(
        *[F.sum(name).alias(name) for name in subset_cols]
    )
    is_edge = [
        F.expr(
            f"IF({name} = 0, false, ({name}_so_far - {name}) * {bins} DIV {name}_total"
            f" < least({name}_so_far * {bins} DIV {name}_total, {bins - 1}))"
        )
        for name, (_, bins) in zip(subset_cols, subsets)
    ]
    with RollingCheckpoint() as checkpoint:
        count_cols = {name: F.col(name) for name in subset_cols}
        ranked_df = with_running_totals(
            counts_df, ["feature"], ["value"], count_cols, checkpoint.pass_on
        )
        edge_rows = (
            ranked_df.select("feature", "value", F.posexplode(F.array(*is_edge)))
            .filter("col")
            .drop("col")
        )
        edge_rows = collect_bounded(
            edge_rows, len(features) * sum(bins for _, bins in subsets), "bin edges"
        )

    edges = [{name: [] for name in features} for _ in subsets]
    for feature_idx, value, subset_idx in edge_rows:
        edges[subset_idx][features[feature_idx]].append(value)
    return edges


def _value_counts(
    features: Sequence[str], subsets: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial per-subset counts of each feature's non-missing values. Features are identified by index."""
    for table in combine_batches(batches):
        subset_rows = {name: np.flatnonzero(table[name].to_numpy()) for name in subsets}
        for feature_idx, column in enumerate(
            feature_arrays(features, table.columns).values()
        ):
            values, inverse = np.unique(column, return_inverse=True)
            counts = {
                name: np.bincount(inverse[rows], minlength=len(values))
                for name, rows in subset_rows.items()
            }
            counts_batch = pa.record_batch(
                {
                    "feature": np.full(len(values), feature_idx),
                    "value": values,
                    **counts,
                }
            )
            yield counts_batch.filter(~np.isnan(values))


def combine_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Concatenate a task's batches into bounded-size tables that are large enough for efficient vectorization."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += batch.num_rows
        if row_count >= _COMBINED_BATCH_ROWS:
            yield pa.Table.from_batches(buffer).combine_chunks()
            buffer, row_count = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer).combine_chunks()
