"""Multi-index hashing (Norouzi, Punjani and Fleet, 2012) for exact Hamming radius search without a full scan.

Codes are split into m substrings, each indexed in its own hash table. Step r probes table ``r % m`` for substrings at
Hamming distance ``r // m`` from the query's substring. A code missed by steps 0 to r exceeds the probed distance in
every table, so its total distance is greater than r. These steps therefore find every code within radius r.
"""

from collections.abc import Iterator

import numpy as np

from tickertone.llm.batches import sizes_to_offsets, iter_range_chunks

# Substrings are this many bits shorter than needed for one bucket per code, since a probe costs more than a hit.
_BITS_SAVED = 5
_PAGE_CODES = 16
_PAGES_PER_BATCH = 1 << 12
_STEPS_PER_BATCH = 6


class MultiIndex:
    """Substring hash tables over binary codes, where each code is a row of 64-bit words.

    Each bucket is stored as contiguous fixed-size pages, so a probe reads whole rows instead of individual entries.
    Unused slots in a page are padded with the sentinel index ``len(codes)``.
    """

    def __init__(self, codes: np.ndarray):
        n_bits = 64 * codes.shape[1]
        self._words = np.ascontiguousarray(codes.T)
        self._parts = np.array_split(
            np.arange(n_bits),
            -(-n_bits // max(4, len(codes).bit_length() - _BITS_SAVED)),
        )
        self._flip_counts = np.bitwise_count(np.arange(1 << len(self._parts[0])))
        self._tables = [
            _build_bucket_pages(keys, 1 << len(part))
            for keys, part in zip(self._substrings(codes), self._parts)
        ]

    def __len__(self) -> int:
        return self._words.shape[1]

    def within(
        self, queries: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the distinct matches within each query's radius as (query indices, code indices), sorted by query.

        Each batch covers a few search steps, and the caller may lower ``radii`` in place between batches. Uses one
        byte of memory per (query, code) pair.
        """
        substrings = self._substrings(queries)
        # Encode each (query, code) pair as one integer: the query's offset plus the code index.
        offsets = np.arange(len(queries) + 1) * (len(self) + 1)
        unseen = np.ones(offsets[-1], bool)
        unseen[offsets[1:] - 1] = False
        steps = range(1)
        while radii.max(initial=-1) >= steps.start:
            matches = []
            for step in steps:
                active_idx = np.flatnonzero(radii >= step)
                for pair_ids in self._hits(
                    step,
                    substrings[step % len(self._tables)][active_idx],
                    offsets[active_idx],
                ):
                    pair_ids = pair_ids.compress(unseen.take(pair_ids))
                    unseen[pair_ids] = False
                    matches.append(self._near(pair_ids, offsets, queries, radii))
            if matches:
                counts, code_indices = _split(np.sort(np.concatenate(matches)), offsets)
                yield np.arange(len(queries)).repeat(counts), code_indices
            steps = range(steps.stop, steps.stop + min(steps.stop, _STEPS_PER_BATCH))

    def _hits(
        self, step: int, substrings: np.ndarray, offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield batches of candidate pair ids from the buckets probed at the given step."""
        distance, table_idx = divmod(step, len(self._tables))
        page_offsets, pages = self._tables[table_idx]
        masks = np.flatnonzero(self._flip_counts[: len(page_offsets) - 1] == distance)
        buckets = (substrings[:, None] ^ masks).ravel()
        offsets = offsets.repeat(len(masks))
        for probe, page in iter_range_chunks(
            page_offsets[buckets], page_offsets[buckets + 1], _PAGES_PER_BATCH
        ):
            pair_ids = offsets[probe].repeat(_PAGE_CODES)
            pair_ids += pages.take(page, axis=0).ravel()
            yield pair_ids

    def _near(
        self,
        pair_ids: np.ndarray,
        offsets: np.ndarray,
        queries: np.ndarray,
        radii: np.ndarray,
    ) -> np.ndarray:
        counts, code_indices = _split(pair_ids, offsets)
        remaining_radius = radii.astype(np.int32).repeat(counts)
        for query_words, code_words in zip(queries.T, self._words):
            remaining_radius -= np.bitwise_count(
                query_words.repeat(counts) ^ code_words.take(code_indices)
            )
        return pair_ids.compress(remaining_radius >= 0)

    def _substrings(self, codes: np.ndarray) -> list[np.ndarray]:
        bits = np.unpackbits(
            np.ascontiguousarray(codes).view(np.uint8), axis=1, bitorder="little"
        )
        return [bits[:, part] @ (1 << np.arange(len(part))) for part in self._parts]


def _build_bucket_pages(
    keys: np.ndarray, bucket_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Group key indices by bucket, returning the per-bucket page offsets and the padded pages."""
    bucket_sizes = np.bincount(keys, minlength=bucket_count)
    page_offsets = sizes_to_offsets(-(-bucket_sizes // _PAGE_CODES))
    padding_before = (page_offsets * _PAGE_CODES - sizes_to_offsets(bucket_sizes))[
        :-1
    ].repeat(bucket_sizes)
    slots = np.full(
        page_offsets[-1] * _PAGE_CODES, len(keys), np.min_scalar_type(len(keys))
    )
    slots[np.arange(len(keys)) + padding_before] = np.argsort(keys, kind="stable")
    return page_offsets, slots.reshape(-1, _PAGE_CODES)


def _split(pair_ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode pair ids into per-query counts and code indices. The ids must be sorted by query."""
    counts = np.diff(np.searchsorted(pair_ids, offsets))
    return counts, pair_ids - offsets[:-1].repeat(counts)
