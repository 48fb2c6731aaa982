"""Near-duplicate document detection using SimHash fingerprints and Golay-code blocking keys."""

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tickertone.llm.batches import to_utf8_bytes, blocks, map_blocks, sizes_to_offsets
from tickertone.llm.components import with_component_ids
from tickertone.llm.forest import UnionFind
from tickertone.llm.golay import compute_blocking_keys
from tickertone.operators.skew import join_skewed
from tickertone.schemas import require_columns
from tickertone.sources.workspace import materialize, staged

_SHINGLE_SEED = 42
_MAX_SUPPORTED_DISTANCE = 4


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash as a long. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    A-Z are lower-cased, words are split on ASCII whitespace, and repeated shingles count each time. A text with fewer
    than ``shingle_words`` words is one shingle. Null texts and texts without words hash to zero.
    """

    def hash_text(data: bytes) -> bytes:
        words = data.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(_SHINGLE_SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).tobytes()

    def hash_block(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(b"".join(map(hash_text, to_utf8_bytes(texts))), np.int64)
        )

    return map_blocks(text.cast("string"), hash_block, pa.int64(), "simhash")


def group_by_simhash(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_limit: int = 1024,
) -> DataFrame:
    """Group documents (``doc_id``, ``text``) transitively, linking fingerprints at most ``max_distance`` bits apart.

    Returns one row per input row: ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected
    component. Fingerprints are deduplicated first, so duplicates add no search cost. Blocking keys with more than
    ``bucket_limit`` fingerprints use an exact fallback search, so the limit does not affect results.

    Null texts and texts without words have fingerprint zero and are linked normally. Rows with duplicate ids are
    separate documents. Null ids sort last, so ``component_id`` is null only if all ids in the group are null.
    Texts are never truncated, and a bit on which the shingles tie is 0. Extra columns are dropped, and empty
    input gives empty output.
    """
    doc_fingerprints, groups = _group_fingerprints(
        docs, shingle_words, max_distance, bucket_limit
    )
    return join_skewed(doc_fingerprints, groups, ["fingerprint"]).select(
        "doc_id", "fingerprint", "leader.component_id"
    )


def without_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_limit: int = 1024,
) -> DataFrame:
    """Deduplicate documents, keeping the full row with the smallest id in each ``group_by_simhash`` group.

    Ties are broken by hashes of the row values, so exactly one row per group remains even with duplicates or null ids.
    """
    _, groups = _group_fingerprints(docs, shingle_words, max_distance, bucket_limit)
    canonical_keys = groups.filter(F.col("first_id") == F.col("leader")).select(
        F.col("leader").alias("identity")
    )
    # Match the join key's type, including nullability, so the join needs no cast and reuses the window's shuffle.
    doc_key = _document_key(F.xxhash64("text")).cast(
        canonical_keys.schema["identity"].dataType
    )
    keyed_docs = docs.select(F.struct("*").alias("record"), doc_key.alias("identity"))
    dedup_window = Window.partitionBy("identity").orderBy(
        F.xxhash64(F.to_json(F.col("record").dropFields("text")))
    )
    deduplicated = keyed_docs.withColumn(
        "place", F.row_number().over(dedup_window)
    ).filter("place = 1")
    return deduplicated.join(canonical_keys, "identity").select("record.*")


def _document_key(text_hash: Column) -> Column:
    """Build a key that identifies a document and sorts by id, with null ids last."""
    doc_id = F.col("doc_id")
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("component_id"),
        text_hash.alias("text_hash"),
    )


def _group_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int, bucket_limit: int
) -> tuple[DataFrame, DataFrame]:
    """Return the document fingerprints, and the smallest document key of each distinct fingerprint and its group."""
    require_columns(docs, ["doc_id", "text"], "documents")
    if shingle_words < 1 or not 0 <= max_distance <= _MAX_SUPPORTED_DISTANCE:
        raise ValueError(
            f"shingles need a word at least, and the distance must be 0 to {_MAX_SUPPORTED_DISTANCE} bits"
        )
    signature = fingerprint(F.col("text"), shingle_words).alias("fingerprint")
    doc_fingerprints = materialize(
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), signature),
        "fingerprints",
    )
    min_doc_key = F.min(_document_key(F.col("text_hash"))).alias("first_id")
    nodes = materialize(
        doc_fingerprints.groupBy(F.col("fingerprint").alias("node")).agg(min_doc_key),
        "distinct-fingerprints",
    )

    with staged(
        nodes.select(
            "node", F.explode(_distinct_keys(F.col("node"), max_distance)).alias("key")
        )
    ) as keyed_nodes:
        with staged(
            keyed_nodes.groupBy("key").count().filter("count > 1")
        ) as bucket_sizes:
            within_limit = F.col("count") <= bucket_limit
            edges = _build_bucket_edges(
                keyed_nodes.join(bucket_sizes.filter(within_limit), "key", "left_semi"),
                max_distance,
            )
            if not bucket_sizes.filter(~within_limit).isEmpty():
                hot_key_nodes = (
                    keyed_nodes.join(
                        bucket_sizes.filter(~within_limit), "key", "left_semi"
                    )
                    .select("node")
                    .distinct()
                )
                edges = edges.unionByName(
                    _build_midpoint_edges(hot_key_nodes, max_distance)
                )
            groups = with_component_ids(nodes, edges)
    return doc_fingerprints, groups.withColumnsRenamed(
        {"node": "fingerprint", "component_id": "leader"}
    )


def _distinct_keys(fingerprints: Column, max_distance: int) -> Column:
    @F.arrow_udf("array<bigint>")
    def golay_keys(values: pa.Array) -> pa.Array:
        keys = np.sort(compute_blocking_keys(values.to_numpy(), max_distance))
        is_new = np.diff(keys, prepend=-1) != 0
        return pa.ListArray.from_arrays(
            sizes_to_offsets(is_new.sum(axis=1)), keys[is_new]
        )

    return golay_keys(fingerprints)


def _build_bucket_edges(keyed_nodes: DataFrame, max_distance: int) -> DataFrame:
    """Compare fingerprints that share a blocking key by Hamming distance and return a spanning forest of matches."""

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for buckets in (
            block for batch in batches for block in blocks(batch["members"])
        ):
            values = buckets.flatten().to_numpy()
            sizes = buckets.value_lengths().to_numpy()
            bucket_end = np.repeat(np.cumsum(sizes), sizes)
            forest = UnionFind(len(values))
            left = np.arange(len(values))
            for offset in range(1, sizes.max()):
                left = left[left + offset < bucket_end[left]]
                matches = left[
                    np.bitwise_count(
                        (values[left] ^ values[left + offset]).view(np.uint64)
                    )
                    <= max_distance
                ]
                forest.link(matches, matches + offset)
            is_non_root = forest.roots != np.arange(len(values))
            yield pa.record_batch(
                {
                    "source": values[is_non_root],
                    "target": values[forest.roots[is_non_root]],
                }
            )

    buckets = (
        keyed_nodes.groupBy("key")
        .agg(F.collect_list("node").alias("members"))
        .select("members")
    )
    return buckets.mapInArrow(verify_candidates, "source bigint, target bigint")


def _build_midpoint_edges(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Build edges with exact connectivity for oversized buckets, using a fixed number of rows per fingerprint.

    Two fingerprints match if and only if some midpoint is within floor(max_distance / 2) bits of one and
    ceil(max_distance / 2) bits of the other. Every fingerprint within a midpoint's outer radius is therefore linked
    to the smallest fingerprint within its inner radius.
    """
    outer_radius = (max_distance + 1) // 2
    inner_radius = max_distance // 2
    masks = [
        sum(1 << bit for bit in bits)
        for n in range(outer_radius + 1)
        for bits in combinations(range(64), n)
    ]
    mask_array = F.from_json(
        F.lit(str(np.array(masks, np.uint64).view(np.int64).tolist())), "array<bigint>"
    )
    midpoints = nodes.withColumn("flip", F.explode(mask_array)).withColumn(
        "point", F.expr("node ^ flip")
    )
    targets = (
        midpoints.filter(F.bit_count("flip") <= inner_radius)
        .groupBy("point")
        .agg(F.min("node").alias("target"))
    )
    return (
        midpoints.join(targets, "point")
        .select(F.col("node").alias("source"), "target")
        .filter("source != target")
    )
