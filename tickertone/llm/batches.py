"""Helpers for column functions that process Arrow arrays in size-limited blocks."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

BLOCK_BYTES = 1 << 19
"""Bytes of text a task processes at once. Working arrays are about 100x larger. A longer text gets its own block."""


def blocks(values: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of a string or list array, each with at most ``limit`` bytes or elements.

    A value that exceeds the limit is yielded in its own slice.
    """
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    sizes = pc.list_value_length(values) if is_list else pc.binary_length(values)
    offsets = sizes_to_offsets(sizes.fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield values[start:stop]
        start = stop


def sizes_to_offsets(sizes) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def iter_range_chunks(
    starts: np.ndarray, ends: np.ndarray, chunk_size: int = 1 << 16
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Expand the ranges and yield ``(range indices, values)`` arrays of at most ``chunk_size`` elements."""
    offsets = sizes_to_offsets(ends - starts)
    shifts = starts - offsets[:-1]
    for chunk_start in range(0, offsets[-1], chunk_size):
        chunk_end = min(chunk_start + chunk_size, offsets[-1])
        low, high = np.searchsorted(offsets, [chunk_start, chunk_end - 1], "right") - 1
        range_indices = np.repeat(
            np.arange(low, high + 1),
            np.diff(offsets[low : high + 2].clip(chunk_start, chunk_end)),
        )
        yield range_indices, shifts[range_indices] + np.arange(chunk_start, chunk_end)


def to_matrix(vectors: pa.Array, dtype) -> np.ndarray:
    """Convert a non-empty list array to a matrix with one row per list. Lists must have equal length and no nulls."""
    return (
        vectors.flatten().to_numpy().astype(dtype, copy=False).reshape(len(vectors), -1)
    )


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating nulls as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def as_strings(texts: pa.Array) -> list[str]:
    """Convert texts to Python strings, treating nulls as empty.

    Spark strings can contain invalid UTF-8, which is replaced with U+FFFD.
    """
    return [text.decode(errors="replace") for text in to_utf8_bytes(texts)]


def map_blocks(
    column: Column | str,
    func: Callable[[pa.Array], pa.Array],
    result_type: pa.DataType,
    udf_name: str,
) -> Column:
    """Apply ``func`` to each block of a column in an Arrow UDF.

    Only this column is sent to Python, so Spark can still prune the others.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, blocks(batch))

    apply.__name__ = udf_name
    return F.arrow_udf(apply, from_arrow_type(result_type))(column)
