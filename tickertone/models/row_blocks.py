"""Binned rows for multiple fits, cached on the executors as blocks of arrays for distributed aggregation."""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.models.binning import Binning, combine_batches
from tickertone.models.trees import Tree, feature_arrays, predict_tree
from tickertone.sources.splits import WHOLE_FILE_SPLIT_BYTES, scan_with_fixed_splits
from tickertone.sources.workspace import scratch_folder

BLOCK_ROWS = 1 << 16
_LEAST_TASK_ROWS = 500_000
_MOST_TASK_ROWS = 16_000_000
_SUMS_MERGED_AT_ONCE = 32
_LONGEST_LINEAGE = 32


class RowSet(NamedTuple):
    """The input to one fit: its binning, training row count, training and validation filters, and row weight."""

    binning: Binning
    row_count: int
    trains: Column
    validates: Column
    weight: Column | None


class Block(NamedTuple):
    """A block of rows from one set. ``bins`` has one row per feature; ``weights`` are scaled by the set's maximum."""

    validates: bool
    bins: np.ndarray
    labels: np.ndarray
    margins: np.ndarray
    weights: np.ndarray | None

    @property
    def columns(self) -> dict[int, np.ndarray]:
        """Each feature's bins minus one, so missing values wrap to the highest bin, followed by the unshifted bins."""
        return dict(enumerate([*(self.bins - 1), *self.bins]))

    def take(self, rows: np.ndarray) -> "Block":
        return Block(
            self.validates,
            *[
                None if array is None else array.take(rows, axis=-1)
                for array in self[1:]
            ],
        )

    def after(self, trees: Sequence[Tree]) -> "Block":
        """Return a copy of the block with the trees' predictions on ``columns`` added to its margins."""
        columns = self.columns
        return self._replace(
            margins=sum((predict_tree(tree, columns) for tree in trees), self.margins)
        )


class RowBlocks:
    """A cached RDD of (set ID, block) pairs. Tasks hold one block at a time, and lost blocks are recomputed.

    Blocks are stored as plain tuples, which executors can read without having this package installed.
    """

    def __init__(self, source: RDD, set_count: int):
        self._source = source
        self._trees = {set_id: [] for set_id in range(set_count)}
        self._updates = 0
        self._cached = [source.persist(StorageLevel.MEMORY_AND_DISK_DESER)]
        self._merge_depth = max(
            1, math.ceil(math.log(source.getNumPartitions(), _SUMS_MERGED_AT_ONCE))
        )

    def totals(
        self, aggregators: Mapping[int, Callable[[Block], np.ndarray | int]]
    ) -> dict[int, np.ndarray]:
        """Apply each set's aggregator to its blocks and sum the results per set, in a single Spark job."""

        def sum_partition(
            blocks: Iterable[tuple[int, tuple]],
        ) -> Iterator[dict[int, np.ndarray]]:
            totals = dict.fromkeys(aggregators, 0)
            for set_id, block in blocks:
                totals[set_id] += aggregators[set_id](Block(*block))
            yield totals

        partial_sums = self._cached[-1].mapPartitions(sum_partition)
        merged = partial_sums.treeReduce(
            lambda a, b: {set_id: a[set_id] + b[set_id] for set_id in a},
            self._merge_depth,
        )
        self.release(keep=1)
        return merged

    def add_trees(self, trees: Mapping[int, Sequence[Tree]]) -> None:
        """Add the trees' predictions to the margins of their sets, and drop any set missing from ``trees``."""
        self._trees = {
            set_id: [*self._trees[set_id], *new_trees]
            for set_id, new_trees in trees.items()
        }
        self._updates += 1
        if self._updates % _LONGEST_LINEAGE:
            updated_rdd = self._cached[-1].mapPartitions(partial(_apply_trees, trees))
        else:
            updated_rdd = self._source.mapPartitions(partial(_apply_trees, self._trees))
        self._cached.append(updated_rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER))

    def release(self, keep: int = 0) -> None:
        while len(self._cached) > keep:
            self._cached.pop(0).unpersist()


@contextmanager
def row_blocks(labelled: DataFrame, sets: Sequence[RowSet]) -> Iterator[RowBlocks]:
    """Yield the blocks of all sets, with zero margins. Rows are shuffled once, even if they belong to several sets."""
    spark = labelled.sparkSession
    binnings = [row_set.binning for row_set in sets]
    columns = {
        name: F.col(name).cast("double")
        for binning in binnings
        for name in (*binning.features, "label")
    }
    weights = {
        f"_weight_{set_id}": row_set.weight.cast("double")
        for set_id, row_set in enumerate(sets)
        if row_set.weight is not None
    }
    for set_id, row_set in enumerate(sets):
        columns[f"_validates_{set_id}"] = F.when(
            row_set.trains | row_set.validates, row_set.validates
        )
    in_any_set = F.coalesce(
        *[f"_validates_{set_id}" for set_id in range(len(sets))]
    ).isNotNull()
    selected_df = labelled.select(
        [column.alias(name) for name, column in (columns | weights).items()]
    ).filter(in_any_set)

    total_rows = sum(row_set.row_count for row_set in sets)
    cores = spark.sparkContext.defaultParallelism
    num_partitions = min(
        math.ceil(total_rows / _LEAST_TASK_ROWS),
        cores * math.ceil(total_rows / cores / _MOST_TASK_ROWS),
    )
    with scratch_folder(spark) as scratch_dir:
        path = f"{scratch_dir}/rows"
        selected_df.repartition(num_partitions).write.parquet(path)
        staged_df = scan_with_fixed_splits(
            spark,
            WHOLE_FILE_SPLIT_BYTES,
            lambda session: session.read.schema(selected_df.schema).parquet(path),
        )
        if weights:
            max_weights = staged_df.agg(*map(F.max, weights)).first()
            staged_df = staged_df.withColumns(
                {
                    name: F.col(name) / max_weight
                    for name, max_weight in zip(weights, max_weights)
                }
            )
        packed_df = staged_df.mapInArrow(
            partial(_pack_blocks, binnings), "number bigint, block binary"
        )
        blocks = RowBlocks(packed_df.rdd.mapValues(pickle.loads), len(sets))
        try:
            yield blocks
        finally:
            blocks.release()


def _apply_trees(
    trees: Mapping[int, Sequence[Tree]], blocks: Iterable[tuple[int, tuple]]
) -> Iterator[tuple]:
    return (
        (set_id, tuple(Block(*block).after(trees[set_id])))
        for set_id, block in blocks
        if set_id in trees
    )


def _pack_blocks(
    binnings: Sequence[Binning], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for table in combine_batches(batches):
        for set_id, binning in enumerate(binnings):
            validation_flags = (
                table[f"_validates_{set_id}"].cast(pa.int8()).fill_null(-1).to_numpy()
            )
            for is_validation in (False, True):
                indices = np.flatnonzero(validation_flags == is_validation)
                for start in range(0, len(indices), BLOCK_ROWS):
                    block = _build_block(
                        table,
                        indices[start : start + BLOCK_ROWS],
                        binning,
                        f"_weight_{set_id}",
                        is_validation,
                    )
                    yield pa.record_batch(
                        {"number": [set_id], "block": [pickle.dumps(tuple(block))]}
                    )


def _build_block(
    table: pa.Table,
    indices: np.ndarray,
    binning: Binning,
    weight: str,
    is_validation: bool,
) -> Block:
    labels = table["label"].take(indices).to_numpy()
    weights = (
        table[weight].take(indices).to_numpy() if weight in table.column_names else None
    )
    if not np.isin(labels, (0, 1)).all():
        raise ValueError("labels must be 0 or 1")
    if weights is not None and not ((weights >= 0) & (weights <= 1)).all():
        raise ValueError("weights must be finite and not negative")
    values = feature_arrays(
        binning.features, table.select(binning.features).take(indices).columns
    )
    return Block(
        is_validation,
        binning.compact(values),
        labels == 1,
        np.zeros(len(indices)),
        weights,
    )
