"""Approximate nearest neighbour search by inner product, using multi-index hashing of learned binary codes."""

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping
from copy import copy
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickertone.limits import collect_bounded
from tickertone.llm.batches import to_list_array, to_matrix
from tickertone.llm.binary_codes import Coder, normalize_vectors
from tickertone.llm.learning import bounded_sample
from tickertone.llm.multi_index import MultiIndex
from tickertone.operators.running_totals import with_running_totals
from tickertone.schemas import require_columns
from tickertone.sources.releases import ReleaseStore
from tickertone.sources.tables import create_local_dataframe
from tickertone.sources.workspace import RollingCheckpoint, materialize, staged

MAX_SHARDS = 1_000_000

_SAMPLES_PER_SHARD = 64
_CODE_BITS_IN_KEY = 40
_MIN_FIT_ROWS = 64
_PAIRS_PER_BATCH = 1 << 21
_VALUES_PER_BATCH = 1 << 15
_LEAST_QUERIES_PER_TASK = 64
_MOST_QUERIES_PER_TASK = 100_000
_TASK_KEYS = ("dimension", "shard", "lane")
_MAX_SHARD_GROWTH = 2
_ENCODERS_SCHEMA = {
    "dimension": "int",
    "centre": "array<double>",
    "rotation": "array<array<double>>",
}
_LAYOUT_SCHEMA = {
    "bits": "int",
    "seed": "bigint",
    "shard_values": "bigint",
    "borders": "array<bigint>",
}


class EncoderSet(NamedTuple):
    """One encoder per vector dimension. Dimensions with too few training samples fall back to a random rotation."""

    fitted: Mapping[int, Coder]
    bits: int
    seed: int

    def of(self, dimension: int) -> Coder:
        return self.fitted.get(dimension) or Coder.random(
            dimension, self.bits, self.seed
        )


class NeighbourIndex:
    """An index of vectors (``vec_id``, ``embedding``) and their ``bits``-bit codes, materialized in shared storage.

    The rotation is fitted on a hash-based sample of at most ``fit_rows`` vectors. Vectors are then range-partitioned
    by code into shards of about ``shard_values`` vector elements, so similar vectors tend to share a shard, while
    large groups of duplicates are still split across shards. A task needs about 40 bytes of memory per element.
    Shards and results depend only on the data and the arguments, not on the input partitioning.

    Rows with a null id, and vectors that are null, empty, zero or contain a null or non-finite value, are excluded
    from both the index and queries. Vectors are only compared with those of the same dimension. Rows are deduplicated,
    an id with several vectors gets its best score, and extra columns are ignored. An empty index returns no results.
    """

    def __init__(
        self,
        vectors: DataFrame,
        bits: int = 128,
        fit_rows: int = 8192,
        shard_values: int = 1 << 22,
        seed: int = 42,
    ):
        if bits % 64 or min(bits, fit_rows, shard_values) < 1:
            raise ValueError(
                "the bits must be a multiple of 64, and all sizes positive"
            )
        rows = _filter_valid_vectors(vectors)
        row_count, value_count = rows.agg(
            F.count("*"), F.sum(F.size("embedding"))
        ).first()
        self._coders = _fit_encoders(rows, row_count, fit_rows, bits, seed)
        self._shard_values = shard_values
        self._borders = (
            _compute_shard_boundaries(rows, self._coders, shard_values)
            if (value_count or 0) > shard_values
            else []
        )
        self.entries = materialize(self._encoded(rows), "neighbour-index")

    @property
    def shard_count(self) -> int:
        return len(self._borders) + 1

    def save(self, path: str) -> int:
        """Publish the entries, rotations and shard boundaries as one new release at ``path`` and return its number."""
        spark, (fitted, bits, seed) = self.entries.sparkSession, self._coders
        encoder_rows = [
            (dimension, encoder.centre.tolist(), encoder.rotation.tolist())
            for dimension, encoder in fitted.items()
        ]
        draft = ReleaseStore(spark, path).draft()
        draft.write("entries", self.entries)
        draft.write(
            "coders", create_local_dataframe(spark, encoder_rows, _ENCODERS_SCHEMA)
        )
        draft.write(
            "layout",
            create_local_dataframe(
                spark,
                [(bits, seed, self._shard_values, np.int64(self._borders))],
                _LAYOUT_SCHEMA,
            ),
        )
        return draft.publish()

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, release_number: int | None = None
    ) -> "NeighbourIndex":
        """Load the given release, or the current one by default. It is read in place, without fitting or encoding."""
        release = ReleaseStore(spark, path).read(release_number)
        index = cls.__new__(cls)
        bits, seed, index._shard_values, index._borders = release["layout"].first()
        # Safe to collect: at most one row per vector dimension in the bounded training sample.
        fitted = {
            dimension: Coder(*map(np.array, params))
            for dimension, *params in release["coders"].collect()
        }
        index._coders, index.entries = (
            EncoderSet(fitted, bits, seed),
            release["entries"],
        )
        return index

    def updated(self, vectors: DataFrame) -> "NeighbourIndex":
        """Return a new index with ``vectors`` upserted by id. An id supplied without a valid vector is deleted.

        The rotations are reused, so only the incoming rows are encoded. If a shard would exceed twice its target size,
        for example after many duplicates are added, all shards are rebalanced. This index is not modified.
        """
        updates = _filter_valid_vectors(vectors)
        index = copy(self)
        unchanged = self.entries.join(
            vectors.selectExpr("CAST(vec_id AS bigint)").distinct(),
            "vec_id",
            "left_anti",
        )
        with staged(self._encoded(updates)) as encoded:
            entries = unchanged.unionByName(encoded)
            shard_sizes = entries.groupBy("shard").agg(F.sum("dimension").alias("load"))
            if not shard_sizes.filter(
                F.col("load") > _MAX_SHARD_GROWTH * self._shard_values
            ).isEmpty():
                rows = entries.select(*updates.columns)
                index._borders = _compute_shard_boundaries(
                    rows, self._coders, self._shard_values
                )
                entries = index._encoded(rows)
            index.entries = materialize(entries, "neighbour-index")
        return index

    def search(self, queries: DataFrame, k: int, confidence: float = 0.95) -> DataFrame:
        """Find the top ``k`` vectors by inner product for each query (``vec_id``, ``embedding``), excluding its own id.

        Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the double-precision inner product of the
        original vectors. Ties go to the smaller id, and a query with fewer than ``k`` candidates returns them all.

        In each shard, every code within a Hamming radius of the query's code is retrieved and scored. The radius
        shrinks as better matches are found: it includes a vector at the top-k threshold with probability
        ``confidence``, and closer vectors with higher probability. A confidence of 1 retrieves every code and is
        exact. Buckets and candidate lists are never truncated. Each query searches its home shard first and uses the
        result to narrow its radius in all other shards.
        """
        if k < 1 or not 0 < confidence <= 1:
            raise ValueError(
                "the count must be positive, and the confidence above 0 and at most 1"
            )
        with staged(self._encoded(_filter_valid_vectors(queries))) as encoded:
            query_count = encoded.count()
            unbounded = encoded.withColumn("floor", F.lit(-math.inf))
            home_matches = _merge_top_k(
                self._searched(
                    unbounded, query_count / self.shard_count, k, confidence
                ),
                k,
            )
            if not self._borders:
                return materialize(home_matches, "neighbours")
            with staged(home_matches) as home_matches:
                thresholds = home_matches.filter(F.col("rank") == k).selectExpr(
                    "query_id AS vec_id", "score AS floor"
                )
                other_shards = F.explode(
                    F.array_remove(
                        F.sequence(F.lit(0), F.lit(len(self._borders))), F.col("shard")
                    )
                )
                bounded = (
                    encoded.join(thresholds, "vec_id", "left")
                    .fillna({"floor": -math.inf})
                    .withColumn("shard", other_shards)
                )
                other_matches = self._searched(bounded, query_count, k, confidence)
                return materialize(
                    _merge_top_k(
                        other_matches.unionByName(home_matches.drop("rank")), k
                    ),
                    "neighbours",
                )

    def recall(self, queries: DataFrame, k: int, confidence: float = 0.95) -> float:
        """Return the recall@k of ``search`` against an exact search, or 1 if there are no exact neighbours."""
        exact = self.search(queries, k, confidence=1)
        approximate = self.search(queries, k, confidence)
        joined = exact.select("query_id", "vec_id").join(
            approximate, ["query_id", "vec_id"], "left"
        )
        return joined.agg(
            F.coalesce(F.avg(F.isnotnull("rank").cast("double")), F.lit(1.0))
        ).first()[0]

    def _encoded(self, rows: DataFrame) -> DataFrame:
        encoded = rows.distinct().withColumn(
            "coded", _encode_and_assign_shard(self._coders, self._borders)
        )
        return encoded.select(
            "vec_id",
            "embedding",
            F.size("embedding").alias("dimension"),
            "coded.code",
            "coded.shard",
        )

    def _searched(
        self, queries: DataFrame, queries_per_shard: float, k: int, confidence: float
    ) -> DataFrame:
        """Return each query's top ``k`` matches in its assigned shard. A task loads one shard and streams the queries.

        If there are many queries or cores would be idle, each shard is replicated and its queries are salted across
        the replicas using the ``lane`` column.
        """
        encoders = self._coders
        cores = queries.sparkSession.sparkContext.defaultParallelism
        replicas_for_parallelism = min(
            cores / self.shard_count, queries_per_shard / _LEAST_QUERIES_PER_TASK
        )
        replica_count = math.ceil(
            max(1, replicas_for_parallelism, queries_per_shard / _MOST_QUERIES_PER_TASK)
        )
        replicated_entries = self.entries.withColumn(
            "lane", F.explode(F.sequence(F.lit(0), F.lit(replica_count - 1)))
        )
        salted_queries = queries.withColumn(
            "lane", F.pmod(F.hash("vec_id"), replica_count)
        )

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for (dimension, *_), chunks in groupby(
                _split_by_task_keys(batches), key=lambda chunk: chunk[0]
            ):
                entry_batches, shard = [], None
                for _, rows in chunks:
                    if rows["floor"].null_count:
                        entry_batches.append(rows)
                    elif entry_batches:
                        shard = shard or _Shard(
                            pa.concat_batches(entry_batches), encoders.of(dimension), k
                        )
                        yield from shard.search(rows, confidence)

        return (
            replicated_entries.unionByName(salted_queries, allowMissingColumns=True)
            .repartitionById(
                self.shard_count * replica_count,
                F.col("shard") * replica_count + F.col("lane"),
            )
            .sortWithinPartitions(*_TASK_KEYS, F.asc_nulls_first("floor"))
            .mapInArrow(
                search_partition, "query_id bigint, vec_id bigint, score double"
            )
        )


class _Shard:
    """An in-memory shard for top-k search, holding its vectors and the substring hash tables of their codes."""

    def __init__(self, rows: pa.RecordBatch, encoder: Coder, k: int):
        self._ids, self._vectors, codes = _unpack_batch(
            _drop_excess_duplicates(rows, k)
        )
        self._coder = encoder
        self._tables = MultiIndex(codes)
        self._count = k
        unit_vectors, self._lengths = normalize_vectors(self._vectors)
        self._units = unit_vectors.astype(np.float32)
        extents = encoder.extents(self._vectors)
        self._ranges = np.column_stack([extents.min(axis=1), extents.max(axis=1)])

    def search(
        self, queries: pa.RecordBatch, confidence: float
    ) -> Iterator[pa.RecordBatch]:
        batch_size = max(1, _PAIRS_PER_BATCH // len(self._ids))
        for start in range(0, len(queries), batch_size):
            yield self._best_for(
                queries.slice(start, batch_size), self._count, confidence
            )

    def _best_for(
        self, queries: pa.RecordBatch, k: int, confidence: float
    ) -> pa.RecordBatch:
        query_ids, vectors, codes = _unpack_batch(queries)
        extents = self._coder.extents(vectors)
        thresholds = queries["floor"].to_numpy().copy()
        radii = self._coder.radii(extents, thresholds, self._ranges, confidence)
        top_k = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        for query_idx, row_idx in self._tables.within(codes, radii):
            candidate_idx = np.flatnonzero(
                ~(self._ceilings(vectors, query_idx, row_idx) < thresholds[query_idx])
            )
            query_idx = query_idx[candidate_idx]
            row_idx = row_idx[candidate_idx]
            scores = self._products(vectors, query_idx, row_idx)
            is_match = (scores >= thresholds[query_idx]) & (
                self._ids[row_idx] != query_ids[query_idx]
            )
            if not is_match.any():
                continue
            new_matches = (
                query_idx[is_match],
                self._ids[row_idx[is_match]],
                scores[is_match],
            )
            *top_k, ranks = _top_k_per_query(
                *map(np.concatenate, zip(top_k, new_matches)), k
            )
            thresholds[top_k[0][ranks == k]] = top_k[2][ranks == k]
            np.minimum(
                radii,
                self._coder.radii(extents, thresholds, self._ranges, confidence),
                out=radii,
            )
        return pa.record_batch(
            {"query_id": query_ids[top_k[0]], "vec_id": top_k[1], "score": top_k[2]}
        )

    def _ceilings(
        self, vectors: np.ndarray, query_idx: np.ndarray, row_idx: np.ndarray
    ) -> np.ndarray:
        """Compute an upper bound on each pair's score from single-precision cosines. Pairs must be sorted by query."""
        unit_vectors, norms = normalize_vectors(vectors)
        unit_vectors = unit_vectors.astype(np.float32)
        cosines = np.empty(len(row_idx), np.float32)
        for i, (start, end) in enumerate(
            pairwise(
                np.searchsorted(query_idx, np.arange(len(unit_vectors) + 1)).tolist()
            )
        ):
            if start < end:
                np.dot(
                    self._units.take(row_idx[start:end], 0),
                    unit_vectors[i],
                    out=cosines[start:end],
                )
        error_bound = 2 * (unit_vectors.shape[1] + 2) * np.finfo(np.float32).eps
        with np.errstate(all="ignore"):
            return (cosines + error_bound) * (
                norms[query_idx] * self._lengths[row_idx]
            ) + np.finfo(np.float64).tiny

    def _products(
        self, vectors: np.ndarray, query_idx: np.ndarray, row_idx: np.ndarray
    ) -> np.ndarray:
        scores = np.empty(len(query_idx))
        batch_size = max(1, _VALUES_PER_BATCH // vectors.shape[1])
        for start in range(0, len(query_idx), batch_size):
            batch = slice(start, start + batch_size)
            scores[batch] = np.einsum(
                "ij,ij->i",
                vectors.take(query_idx[batch], 0),
                self._vectors.take(row_idx[batch], 0),
            )
        return scores


def _drop_excess_duplicates(rows: pa.RecordBatch, k: int) -> pa.RecordBatch:
    """Keep the ``k + 1`` smallest ids per distinct vector: duplicates always tie, and one may be the query itself."""
    _, code_idx, code_counts = np.unique(
        to_matrix(rows["code"], np.int64)[:, 0], return_inverse=True, return_counts=True
    )
    has_frequent_code = code_counts[code_idx] > k + 1
    if not has_frequent_code.any():
        return rows
    candidates = rows.filter(has_frequent_code)
    vectors = to_matrix(candidates["embedding"], np.float64)
    group_ids = np.unique(
        vectors.view(f"V{vectors[0].nbytes}").ravel(), return_inverse=True
    )[1]
    order = np.lexsort([candidates["vec_id"].to_numpy(), group_ids])
    rank_in_group = np.arange(len(order)) - np.searchsorted(
        group_ids[order], group_ids[order]
    )
    return pa.concat_batches(
        [rows.filter(~has_frequent_code), candidates.take(order[rank_in_group <= k])]
    )


def _top_k_per_query(
    query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> list[np.ndarray]:
    """Return the query indices, ids, scores and 1-based ranks of each query's top ``k`` distinct ids."""
    by_id = np.lexsort([-scores, ids, query_idx])
    by_id = by_id[
        (np.diff(query_idx[by_id], prepend=-1) != 0)
        | (np.diff(ids[by_id], prepend=0) != 0)
    ]
    order = by_id[np.lexsort([-scores[by_id], query_idx[by_id]])]
    ranks = np.arange(1, len(order) + 1) - np.searchsorted(
        query_idx[order], query_idx[order]
    )
    return [
        column[ranks <= k]
        for column in (query_idx[order], ids[order], scores[order], ranks)
    ]


def _merge_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Merge shard results into a global top ``k`` per query. Each window is bounded by ``k`` rows per shard."""
    deduplicated = candidates.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return deduplicated.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    require_columns(vectors, ["vec_id", "embedding"], "embeddings")
    element_type = (
        "float" if dict(vectors.dtypes)["embedding"] == "array<float>" else "double"
    )
    rows = vectors.selectExpr(
        "CAST(vec_id AS bigint)", f"CAST(embedding AS array<{element_type}>)"
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    return rows.filter(
        F.isnotnull("vec_id")
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )


def _fit_encoders(
    rows: DataFrame, row_count: int, fit_rows: int, bits: int, seed: int
) -> EncoderSet:
    sample_hash = F.xxhash64(F.lit(seed), "embedding")
    by_dimension = defaultdict(list)
    for vector in (
        bounded_sample(rows.select("embedding"), sample_hash, row_count, fit_rows)
        .toArrow()[0]
        .to_numpy()
    ):
        by_dimension[len(vector)].append(vector)
    samples = (
        np.array(sample, np.float64)
        for sample in by_dimension.values()
        if len(sample) >= _MIN_FIT_ROWS
    )
    return EncoderSet(
        {sample.shape[1]: Coder.fit(sample, bits, seed) for sample in samples},
        bits,
        seed,
    )


def _encode_and_assign_shard(encoders: EncoderSet, boundaries: list[int]) -> Column:
    """Compute each row's ``code``, ``shard`` and range partition ``key`` (a code prefix followed by a row hash)."""
    boundaries = np.array(boundaries, np.int64)

    @F.arrow_udf("code array<bigint>, key bigint, shard int")
    def encode(vectors: pa.Array, hashes: pa.Array) -> pa.Array:
        codes = np.empty((len(vectors), encoders.bits // 64), np.int64)
        dimensions = pc.list_value_length(vectors).to_numpy()
        for dimension in np.unique(dimensions).tolist():
            mask = dimensions == dimension
            codes[mask] = (
                encoders.of(dimension)
                .encode(to_matrix(vectors.filter(mask), np.float64))
                .view(np.int64)
            )
        hash_mask = (1 << 64 - _CODE_BITS_IN_KEY) - 1
        keys = codes[:, 0] & ~hash_mask | hashes.to_numpy() & hash_mask
        shards = np.searchsorted(boundaries, keys).astype(np.int32)
        return pa.StructArray.from_arrays(
            [to_list_array(codes), keys, shards], ["code", "key", "shard"]
        )

    return encode("embedding", F.xxhash64("vec_id", "embedding"))


def _compute_shard_boundaries(
    rows: DataFrame, encoders: EncoderSet, shard_values: int
) -> list[int]:
    """Select evenly spaced keys from a hash-based sample, since a range partitioner's sample is nondeterministic."""
    uniform_hash = (
        F.xxhash64(F.lit(encoders.seed), "vec_id", "embedding") / F.lit(2.0**64) + 0.5
    )
    sample = rows.filter(
        uniform_hash < F.size("embedding") * (_SAMPLES_PER_SHARD / shard_values)
    )
    with RollingCheckpoint() as checkpoint:
        keys = checkpoint.pass_on(
            sample.select(
                _encode_and_assign_shard(encoders, [])["key"].alias("key")
            ).distinct()
        )
        ranked = with_running_totals(
            keys, [], ["key"], {"keys": F.lit(1)}, checkpoint.pass_on
        )
        boundaries = ranked.filter(
            F.col("keys_so_far") % _SAMPLES_PER_SHARD == 0
        ).select("key")
        return sorted(
            key
            for (key,) in collect_bounded(
                boundaries, MAX_SHARDS, "shards; raise shard_values"
            )
        )


def _split_by_task_keys(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, ...], pa.RecordBatch]]:
    """Split sorted batches where the task keys change or query rows begin, yielding (task keys, slice) pairs."""
    for batch in filter(len, batches):
        is_query = batch["floor"].is_valid().to_numpy(zero_copy_only=False)
        keys = np.column_stack(
            [*(batch[name].to_numpy() for name in _TASK_KEYS), is_query]
        )
        for start, end in pairwise(
            [0, *np.flatnonzero(np.diff(keys, axis=0).any(axis=1)) + 1, len(batch)]
        ):
            yield tuple(keys[start, :-1].tolist()), batch.slice(start, end - start)


def _unpack_batch(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    codes = to_matrix(rows["code"], np.int64).view(np.uint64)
    return rows["vec_id"].to_numpy(), to_matrix(rows["embedding"], np.float64), codes
