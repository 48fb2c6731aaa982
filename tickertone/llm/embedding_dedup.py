"""Near-duplicate detection by cosine similarity, prefiltered using int8 dot products with bounded error."""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.llm.components import with_component_ids
from tickertone.llm.forest import UnionFind
from tickertone.operators.skew import join_skewed
from tickertone.schemas import require_columns
from tickertone.sources.workspace import materialize

_QUANTISATION_LEVELS = 127
_MAX_CHUNK_ROWS = 512
_MAX_CHUNK_VALUES = 1 << 20
# Well above the rounding error of computing the bound in single precision.
_ROUNDING_MARGIN = 1e-5


class Quantised(NamedTuple):
    """Unit vectors approximated as ``scales * codes``; ``errors`` holds the L2 norms of the residuals."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    def rows(self, row_slice: slice) -> "Quantised":
        return Quantised(
            self.codes[row_slice], self.scales[row_slice], self.errors[row_slice]
        )


def quantise(unit_vectors: np.ndarray) -> Quantised:
    scales = (np.abs(unit_vectors).max(axis=1) / _QUANTISATION_LEVELS).astype(
        np.float32
    )
    codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
    errors = np.linalg.norm(
        unit_vectors - scales[:, None].astype(np.float64) * codes, axis=1
    )
    return Quantised(codes, scales, errors.astype(np.float32))


def cosine_upper_bounds(left: Quantised, right: Quantised) -> np.ndarray:
    """Return an upper bound on the cosine similarity of every pair of vectors.

    With u = p + e and v = q + f, u.v - p.q is e.v + p.f, at most |e| + (1 + |e|) |f| by Cauchy-Schwarz. NumPy has
    no fast integer matmul, so the codes are multiplied in a float type that represents every sum exactly.
    """
    exact_dtype = (
        np.float32
        if left.codes.shape[1] * _QUANTISATION_LEVELS**2 < 1 << 24
        else np.float64
    )
    upper_bounds = left.codes.astype(exact_dtype) @ right.codes.astype(exact_dtype).T
    upper_bounds *= np.outer(left.scales, right.scales)
    upper_bounds += np.outer(1 + left.errors, 1 + right.errors) - (1 - _ROUNDING_MARGIN)
    return upper_bounds


def tile_count(
    num_vectors: Column,
    dimension: Column,
    tile_rows: int,
    tile_values: int,
    num_tasks: int,
) -> Column:
    """Return the number of tiles for a label, which is also the shuffle replication factor of its vectors.

    Tiles hold about ``tile_rows`` vectors until there are enough tile pairs for ``num_tasks`` tasks. Beyond that,
    the tiles grow instead, up to ``tile_values`` elements each.
    """
    tiles_for_parallelism = F.least(
        F.ceil(num_vectors / tile_rows), F.lit(math.ceil(math.sqrt(2 * num_tasks)))
    )
    return F.greatest(
        tiles_for_parallelism, F.ceil(num_vectors * dimension / tile_values)
    )


def group_similar_embeddings(
    vectors: DataFrame,
    threshold: float = 0.93,
    tile_rows: int = 4096,
    tile_values: int = 1 << 22,
) -> DataFrame:
    """Link same-label vectors (``vec_id``, ``embedding``, ``label``) with cosine similarity of at least ``threshold``.

    Returns one row per input row: ``vec_id``, ``n_links`` (the number of other rows linked directly), ``component_id``
    (the smallest reachable id) and ``kept`` (true if the two ids are equal). There are no false negatives: every pair
    that the error bound cannot rule out is verified in double precision.

    Identical vectors are deduplicated first and weighted by their count. Each label is split into tiles according to
    ``tile_count``. Each tile pair is compared independently and returns one row per vector, so neither large labels
    nor large duplicate groups cause skew. A task needs about ``80 * tile_values`` bytes. Compute cost is quadratic in
    the number of distinct vectors per label. Results are joined back on a 128-bit digest, without the vectors.

    Rows with a null label are never linked, nor are vectors that are null, empty, all zero or contain a null or
    non-finite value. Vectors of different dimensions are not linked to each other; duplicate rows are. Null ids are
    ignored when choosing the smallest id. The threshold is inclusive, and vectors are never truncated. Extra columns
    are dropped, and empty input produces empty output.
    """
    require_columns(vectors, ["vec_id", "embedding", "label"], "embeddings")
    if threshold > 1 or min(tile_rows, tile_values) < 1:
        raise ValueError(
            "the threshold must be at most 1, and the sizes of a tile positive"
        )
    element_type = (
        "float" if dict(vectors.dtypes)["embedding"] == "array<float>" else "double"
    )
    rows = vectors.select(
        "vec_id", "label", F.col("embedding").cast(f"array<{element_type}>")
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.col("label").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    is_valid = is_valid.eqNullSafe(True)

    digest_cols = {
        f"digest_{seed}": F.xxhash64(F.lit(seed), "label", "embedding")
        for seed in (1, 2)
    }
    valid_rows = rows.filter(is_valid).withColumns(digest_cols)
    deduplicated = valid_rows.groupBy(*digest_cols, "label", "embedding")
    deduplicated = deduplicated.agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
    )
    nodes = materialize(
        deduplicated.withColumn("node", F.monotonically_increasing_id()),
        "distinct-vectors",
    )
    tile_links = materialize(
        _compute_tile_links(nodes, threshold, tile_rows, tile_values), "vector-links"
    )

    degrees = tile_links.groupBy("node").agg(F.sum("links").alias("links"))
    edges = tile_links.selectExpr("node AS source", "root AS target")
    components = with_component_ids(nodes.drop("label", "embedding"), edges).join(
        degrees, "node", "left"
    )
    n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    joined = join_skewed(
        valid_rows.select("vec_id", *digest_cols), components, list(digest_cols)
    )
    invalid_rows = rows.filter(~is_valid).selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    result = joined.select(
        "vec_id", n_links.alias("n_links"), "component_id"
    ).unionByName(invalid_rows)
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _compute_tile_links(
    nodes: DataFrame, threshold: float, tile_rows: int, tile_values: int
) -> DataFrame:
    """Return the weighted link count and local component root of each linked vector in each tile pair."""
    spark = nodes.sparkSession
    group_cols = ["label", "dimension"]
    num_tasks = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    nodes = nodes.withColumn("dimension", F.size("embedding"))
    num_tiles = tile_count(
        F.count("*"), F.col("dimension"), tile_rows, tile_values, num_tasks
    )
    tile_counts = nodes.groupBy(*group_cols).agg(num_tiles.alias("tiles"))
    replicated = (
        join_skewed(nodes, tile_counts, group_cols)
        .withColumn("tile", F.pmod(F.xxhash64("node"), "tiles"))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .select(
            F.sha2(F.to_json(F.struct(*group_cols)), 256).alias("family"),
            F.least("tile", "partner").alias("low"),
            F.greatest("tile", "partner").alias("high"),
            *["tile", "node", "copies", "embedding"],
        )
    )

    def compare(tiles: pa.Table) -> pa.Table:
        return _compare_tiles(tiles.sort_by("tile"), threshold)

    return replicated.groupBy("family", "low", "high").applyInArrow(
        compare, "node bigint, links bigint, root bigint"
    )


def _compare_tiles(tiles: pa.Table, threshold: float) -> pa.Table:
    nodes = tiles["node"].to_numpy()
    weights = tiles["copies"].to_numpy()
    vectors = (
        tiles["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(nodes), -1)
    )
    # Scaling by a power of two preserves cosine similarity and avoids overflow or underflow when squaring.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    norms = np.linalg.norm(vectors, axis=1)
    quantised = quantise(vectors / norms[:, None])

    low = tiles["low"][0].as_py()
    high = tiles["high"][0].as_py()
    left_size = int(np.sum(tiles["tile"].to_numpy() == low))
    union_find = UnionFind(len(nodes))
    link_counts = np.zeros(len(nodes), np.int64)
    for left, right in _iter_candidate_pairs(
        quantised, left_size, 0 if low == high else left_size, threshold
    ):
        is_similar = (
            np.einsum("ij,ij->i", vectors[left], vectors[right])
            / (norms[left] * norms[right])
            >= threshold
        )
        left, right = left[is_similar], right[is_similar]
        np.add.at(link_counts, left, weights[right])
        np.add.at(link_counts, right, weights[left])
        union_find.link(left, right)
    return pa.table(
        {"node": nodes, "links": link_counts, "root": nodes[union_find.roots]}
    ).filter(link_counts > 0)


def _iter_candidate_pairs(
    quantised: Quantised, left_end: int, right_start: int, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded-size chunks of row index pairs (left < right) whose cosine upper bound meets the threshold."""
    row_count, dimension = quantised.codes.shape
    chunk_size = max(1, _MAX_CHUNK_VALUES // dimension)
    for left_offset in range(0, left_end, _MAX_CHUNK_ROWS):
        left_chunk = quantised.rows(
            slice(left_offset, min(left_offset + _MAX_CHUNK_ROWS, left_end))
        )
        for right_offset in range(
            max(left_offset, right_start), row_count, _MAX_CHUNK_ROWS
        ):
            upper_bounds = cosine_upper_bounds(
                left_chunk,
                quantised.rows(slice(right_offset, right_offset + _MAX_CHUNK_ROWS)),
            )
            rows, cols = np.divmod(
                np.flatnonzero(upper_bounds >= threshold), upper_bounds.shape[1]
            )
            is_ordered = left_offset + rows < right_offset + cols
            left = left_offset + rows[is_ordered]
            right = right_offset + cols[is_ordered]
            for start in range(0, len(left), chunk_size):
                yield left[start : start + chunk_size], right[
                    start : start + chunk_size
                ]
