"""Longest common extension (LCE) queries over a sample of sorted suffixes (Burkhardt and Karkkainen, 2003).

Every residue modulo ``MODULUS`` is the difference of two members of ``COVER``. Any two positions therefore reach
sampled positions after a common shift of fewer than ``MODULUS`` symbols, so only the sampled suffixes need sorting.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# A perfect difference set, which samples one position in seven.
MODULUS, COVER = 57, (0, 1, 3, 13, 32, 36, 43, 52)


def _build_cover_lookup() -> np.ndarray:
    """Map each difference d to a cover member m such that ``(m + d) % MODULUS`` is also in the cover."""
    return np.array(
        [
            next(member for member in COVER if (member + diff) % MODULUS in COVER)
            for diff in range(MODULUS)
        ]
    )


_COVER_LOOKUP = _build_cover_lookup()


class LongestCommonExtensionIndex:
    """Constant-time lookup of the common prefix length of two suffixes of a non-negative integer sequence."""

    def __init__(self, symbols: np.ndarray):
        num_periods = len(symbols) // MODULUS + 2
        # Pad with unique sentinels so every comparison stops at the end of the sequence.
        padding = -1 - np.arange((num_periods + 1) * MODULUS - len(symbols))
        self._symbols = np.concatenate([symbols, padding]).astype(np.int32)
        self._samples = (np.arange(num_periods)[:, None] * MODULUS + COVER).ravel()

        classes = self._prefix_classes()
        self._ranks = classes.pop()
        self._minima = _build_sparse_table(self._neighbour_extensions(classes))

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCE of each pair of positions, which must differ and be at most the sequence length."""
        shifts = (_COVER_LOOKUP[(right - left) % MODULUS] - left) % MODULUS
        lengths = self._compared(left, right, shifts)
        matched = np.flatnonzero(lengths == shifts)
        ranks = self._ranks[
            np.searchsorted(
                self._samples,
                [left[matched] + shifts[matched], right[matched] + shifts[matched]],
            )
        ]
        low, high = ranks.min(axis=0), ranks.max(axis=0)
        level = np.frexp(high - low)[1] - 1
        lengths[matched] += np.minimum(
            self._minima[level, low], self._minima[level, high - (1 << level)]
        )
        return lengths

    def _prefix_classes(self) -> list[np.ndarray]:
        """Rank the sampled suffixes by prefix doubling.

        Entry k ranks them by their first ``MODULUS << k`` symbols. All ranks in the last entry are distinct.
        """
        windows = sliding_window_view(self._symbols, MODULUS)[self._samples]
        keys = windows.view(f"V{MODULUS * windows.itemsize}").ravel()
        classes = []
        while True:
            distinct_keys, ranks = np.unique(keys, return_inverse=True)
            classes.append(ranks.astype(np.int32))
            if len(distinct_keys) == len(ranks):
                return classes
            # A sample shifted by whole periods is also a sample. Prefixes that reach the end are already unique.
            keys = ranks * len(distinct_keys) + np.roll(
                ranks, -(len(COVER) << len(classes) - 1)
            )

    def _neighbour_extensions(self, classes: list[np.ndarray]) -> np.ndarray:
        """Build the LCP array of the sorted samples, comparing whole periods by class and the remainder directly."""
        order = np.argsort(self._ranks)
        left = order[:-1]
        right = order[1:]
        periods = np.zeros(len(order) - 1, np.int64)
        for level, ranks in reversed(list(enumerate(classes))):
            periods += (
                ranks[left + periods * len(COVER)]
                == ranks[right + periods * len(COVER)]
            ) * (1 << level)
        offsets = periods * MODULUS
        remainders = self._compared(
            self._samples[left] + offsets,
            self._samples[right] + offsets,
            np.full_like(periods, MODULUS),
        )
        return offsets + remainders

    def _compared(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Compute LCEs symbol by symbol, capped at ``limits``. Most pairs mismatch on the first symbol."""
        lengths = np.zeros(len(left), np.int64)
        active = np.flatnonzero(limits)
        for step in range(MODULUS):
            active = active[
                self._symbols[left[active] + step]
                == self._symbols[right[active] + step]
            ]
            lengths[active] += 1
            active = active[limits[active] > step + 1]
            if not len(active):
                break
        return lengths


def _build_sparse_table(values: np.ndarray) -> np.ndarray:
    """Build a range minimum query table. Row k holds the minimum of the ``2**k`` values starting at each index."""
    table = np.zeros((len(values).bit_length(), len(values)), np.int32)
    table[0] = values
    for level in range(1, len(table)):
        half = 1 << level - 1
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    return table
