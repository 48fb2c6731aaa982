"""Benchmark decontamination by fuzzy matching of benchmark items against documents.

An item may differ from a passage by up to k word edits. If it is split into k + 1 segments, at least one must match
exactly, so edit distance is only computed around exact segment hits. A common phrase can be a segment of thousands
of items and occur throughout a corpus, so hits first go through a bigram count filter that has no false negatives.
"""

import math
from collections import defaultdict
from collections.abc import Hashable, Iterator, Sequence
from contextlib import ExitStack
from functools import reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.llm.batches import (
    as_strings,
    blocks,
    map_blocks,
    sizes_to_offsets,
    iter_range_chunks,
)
from tickertone.llm.words import RangeHashes, Words, combine_hashes
from tickertone.schemas import require_columns
from tickertone.sources.workspace import materialize, staged

_MATCH_FIELDS = {
    "item_id": pa.int64(),
    "distance": pa.int32(),
    **dict.fromkeys(("start", "end", "item_words"), pa.int64()),
}
_MATCH_LIST_TYPE = pa.list_(pa.struct(_MATCH_FIELDS))


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.2,
    index_bytes: int = 16 << 20,
) -> DataFrame:
    """Find the benchmark items (``item_id``, ``text``) that occur in each document (``doc_id``, ``text``).

    Texts are compared word by word, ignoring case and punctuation. An item of m words matches any passage within
    ``error_rate * m`` insertions, deletions and substitutions, with no false negatives. Returns ``doc_id`` and
    ``matches``, sorted by item. Each match has ``item_id``, the ``distance``, ``start`` and ``end`` of the closest
    passage (ties go to the earliest end), and the item's length as ``item_words``.

    The benchmark is sent to the tasks in shards of about ``index_bytes``, with one scan of the documents per shard.
    A single shard needs no shuffle. With multiple shards, each writes only its matches, keyed by a digest of the
    text, and these are joined back to the documents.

    Texts and items are never truncated; those that are null or have no words match nothing. Items are deduplicated,
    duplicate documents each produce a row, null ids are preserved, and extra columns are dropped. Empty ``docs``
    produces no rows, and an empty ``benchmark`` produces no matches.
    """
    require_columns(docs, ["doc_id", "text"], "documents")
    doc_matches = _with_matches(
        docs, F.struct("doc_id"), benchmark, error_rate, index_bytes, min_item_words=1
    )
    return doc_matches.select("record.doc_id", F.sort_array("matches").alias("matches"))


def remove_contaminated_docs(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.2,
    index_bytes: int = 16 << 20,
    min_item_words: int = 5,
) -> DataFrame:
    """Return the rows in which ``find_benchmark_matches`` finds no match, preserving all columns.

    Items of one or two words occur in ordinary text and would filter out much of a corpus, so an item with fewer
    than ``min_item_words`` words raises ``ValueError``. Items with no words are ignored.
    """
    require_columns(docs, ["text"], "documents")
    doc_matches = _with_matches(
        docs, F.struct("*"), benchmark, error_rate, index_bytes, min_item_words
    )
    return doc_matches.where(F.size("matches") == 0).select("record.*")


def _with_matches(
    docs: DataFrame,
    record: Column,
    benchmark: DataFrame,
    error_rate: float,
    index_bytes: int,
    min_item_words: int,
) -> DataFrame:
    require_columns(benchmark, ["item_id", "text"], "benchmark")
    if not 0 <= error_rate < 1:
        raise ValueError("the error rate must be at least 0 and below 1")
    items = (
        benchmark.selectExpr("CAST(item_id AS bigint)", "CAST(text AS string)")
        .where("text != ''")
        .distinct()
    )
    num_shards = math.ceil(
        (items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / index_bytes
    )
    text = F.col("text").cast("string")

    def search_shard(shard: int) -> Column:
        shard_items = items.where(
            F.pmod(F.xxhash64("item_id", "text"), num_shards) == shard
        ).toArrow()
        index = BenchmarkSegmentIndex(
            shard_items["item_id"].to_pylist(),
            shard_items["text"].combine_chunks(),
            error_rate,
        )
        if short_ids := index.items_shorter_than(min_item_words):
            raise ValueError(
                f"benchmark items such as {short_ids[:10]} have fewer than {min_item_words} words and would drop"
                " ordinary documents; remove them from the benchmark or lower min_item_words"
            )
        return map_blocks(text, index.search, _MATCH_LIST_TYPE, "find_benchmark_items")

    if num_shards == 1:
        return docs.select(record.alias("record"), search_shard(0).alias("matches"))
    digest = F.unhex(F.sha2(text, 256)).alias("digest")
    with ExitStack() as stack:
        shard_matches = (
            docs.select(
                digest, F.explode(search_shard(shard)).alias("match")
            ).distinct()
            for shard in range(num_shards)
        )
        all_matches = reduce(
            DataFrame.union, (stack.enter_context(staged(df)) for df in shard_matches)
        )
        # Materialize so Spark knows the size of the matches and only shuffles the documents if it cannot broadcast.
        matches_by_digest = materialize(
            all_matches.groupBy("digest").agg(F.collect_list("match").alias("matches")),
            "matches",
        )
    joined = docs.select(record.alias("record"), digest).join(
        matches_by_digest, "digest", "left"
    )
    return joined.select("record", F.coalesce("matches", F.array()).alias("matches"))


class BenchmarkSegmentIndex:
    """Inverted index of benchmark item segments, keyed by the hash of each segment's words."""

    def __init__(self, item_ids: list[int | None], texts: pa.Array, error_rate: float):
        hashes, word_counts = [np.empty(0, np.uint64)], []
        for block in blocks(texts):
            words = Words(as_strings(block))
            hashes.append(combine_hashes(words.hashes))
            word_counts += words.counts.tolist()
        self._item_ids = item_ids
        self._words = np.concatenate(hashes)
        self._bounds = sizes_to_offsets(word_counts)
        self._budgets = np.array(
            [int(round(error_rate * count, 9)) for count in word_counts], np.int64
        )
        word_to_item = np.repeat(np.arange(len(word_counts)), np.diff(self._bounds))
        self._word_pairs = pd.Index(
            np.unique(
                combine_hashes(word_to_item[:-1], self._words[:-1], self._words[1:])
            )
        )

        segments = (
            (item, start, end)
            for item, (count, max_edits) in enumerate(
                zip(word_counts, self._budgets.tolist())
            )
            if count
            for start, end in pairwise(
                count * segment // (max_edits + 1) for segment in range(max_edits + 2)
            )
        )
        items, starts, ends = np.fromiter(segments, (np.int64, 3)).T
        keys = RangeHashes(self._words)(
            self._bounds[items] + starts, self._bounds[items] + ends
        )
        distinct_keys, key_counts = np.unique(keys, return_counts=True)
        self._keys = pd.Index(distinct_keys)
        self._key_bounds = sizes_to_offsets(key_counts)
        self._pieces = np.stack([items, starts], axis=1)[np.argsort(keys)]
        self._piece_lengths = np.unique(ends - starts).tolist()

    def items_shorter_than(self, min_words: int) -> list[int | None]:
        return [
            item_id
            for item_id, count in zip(self._item_ids, np.diff(self._bounds))
            if 0 < count < min_words
        ]

    def search(self, texts: pa.Array) -> pa.Array:
        words = Words(as_strings(texts))
        word_hashes = combine_hashes(words.hashes)
        matches = [[] for _ in texts]
        for (text_idx, item), alignments in self._alignments(
            words, word_hashes
        ).items():
            pattern, max_edits = (
                self._words[self._bounds[item] : self._bounds[item + 1]].tolist(),
                self._budgets[item],
            )
            windows = _merge_windows(sorted(alignments), len(pattern), max_edits)
            windows = np.clip(windows, *words.bounds[text_idx : text_idx + 2]).tolist()
            distance, end, low = min(
                (distance, end, low)
                for low, high in windows
                for end, distance in enumerate(
                    myers_distances(pattern, word_hashes[low:high].tolist()), low + 1
                )
            )
            if distance <= max_edits:
                reverse_distances = myers_distances(
                    pattern[::-1], word_hashes[low:end][::-1].tolist(), anchored=True
                )
                length = next(
                    length
                    for length, candidate in enumerate(reverse_distances, 1)
                    if candidate == distance
                )
                span = words.offsets(end - length, end - 1)
                matches[text_idx].append(
                    (self._item_ids[item], distance, *span, len(pattern))
                )
        return pa.array(matches, _MATCH_LIST_TYPE)

    def _alignments(
        self, words: Words, word_hashes: np.ndarray
    ) -> dict[tuple[int, int], set[int]]:
        """Map each (text, item) pair to the start word positions implied by hits that pass the bigram filter."""
        alignments = defaultdict(set)
        for hits in self._piece_hits(words, word_hashes):
            _, items, starts = hits.T
            for text_idx, item, start in hits[
                self._keeps_enough_pairs(items, starts, word_hashes)
            ].tolist():
                alignments[text_idx, item].add(start)
        return alignments

    def _piece_hits(
        self, words: Words, word_hashes: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield (text, item, start) hits in chunks of bounded size, even when many items share a segment."""
        range_hashes = RangeHashes(word_hashes)
        for length in self._piece_lengths:
            keys = self._keys.get_indexer(
                range_hashes(slice(None, -length), slice(length, None))
            )
            positions = np.flatnonzero(keys >= 0)
            for hit, segment in iter_range_chunks(
                self._key_bounds[keys[positions]], self._key_bounds[keys[positions] + 1]
            ):
                items, offsets = self._pieces[segment].T
                hits = words.text_no[positions[hit]], items, positions[hit] - offsets
                yield np.stack(hits, axis=1)[
                    ~pd.Index(combine_hashes(*hits)).duplicated()
                ]

    def _keeps_enough_pairs(
        self, items: np.ndarray, starts: np.ndarray, word_hashes: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the hits that share enough word bigrams with their item to be a match.

        Each edit changes at most two of an item's bigrams, so a match must contain all the others.
        """
        bigram_counts = self._bounds[items + 1] - self._bounds[items] - 1
        max_edits = self._budgets[items]
        shared_counts = np.zeros(len(items), np.int64)
        for hit, pos in iter_range_chunks(
            *np.clip(
                [starts - max_edits, starts + bigram_counts + max_edits],
                0,
                len(word_hashes) - 1,
            )
        ):
            is_shared = (
                self._word_pairs.get_indexer(
                    combine_hashes(items[hit], word_hashes[pos], word_hashes[pos + 1])
                )
                >= 0
            )
            np.add.at(shared_counts, hit[is_shared], 1)
        return shared_counts >= bigram_counts - 2 * max_edits


def _merge_windows(
    starts: Sequence[int], length: int, max_edits: int
) -> list[list[int]]:
    """Merge overlapping search windows so repetitive text is scanned once per item, regardless of the hit count."""
    windows = []
    for start in starts:
        if not windows or start - max_edits > windows[-1][1]:
            windows.append([start - max_edits, 0])
        windows[-1][1] = start + length + max_edits
    return windows


def myers_distances(
    pattern: Sequence[Hashable], text: Sequence[Hashable], anchored: bool = False
) -> Iterator[int]:
    """For each position in ``text``, yield the minimum edit distance from ``pattern`` to a substring ending there.

    If ``anchored``, the substring must be a prefix of the text. Uses Myers' bit-parallel algorithm (1999): each column
    of the distance matrix is encoded as bit vectors of its positive and negative deltas, stored in
    arbitrary-precision integers.
    """
    symbol_masks = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    distance = len(pattern)
    last_row = len(pattern) - 1
    full_mask = (1 << len(pattern)) - 1
    vert_pos, vert_neg = full_mask, 0
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            ((match_mask & vert_pos) + vert_pos) ^ vert_pos | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_row & 1) - (horiz_neg >> last_row & 1)
        horiz_pos = horiz_pos << 1 | anchored
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = horiz_pos & diag_zero & full_mask
        yield distance
