"""Vectorised word segmentation and hashing for a batch of texts, using NumPy arrays."""

import unicodedata
from collections.abc import Callable, Sequence

import numpy as np

from tickertone.llm.batches import sizes_to_offsets

_HASH_MODULUS = 1 << 64
_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)

# Kana and CJK ideograph blocks. These scripts do not separate words with spaces.
_UNSPACED_RANGES = (
    (0x3040, 0x30FF),
    (0x3400, 0x9FFF),
    (0xF900, 0xFAFF),
    (0x20000, 0x3FFFF),
)


def combine_hashes(*parts: np.ndarray | int) -> np.ndarray:
    """Combine arrays or scalars element-wise into 64-bit hashes. The result depends on argument order."""
    hashes = np.ones(1, np.uint64)
    for part in parts:
        hashes = (
            hashes ^ np.asarray(part).astype(np.uint64, copy=False)
        ) * _MIX_MULTIPLIER
        hashes ^= hashes >> np.uint64(29)
    return hashes


class RangeHashes:
    """Computes a position-independent 64-bit polynomial hash of any range of a sequence in constant time."""

    def __init__(self, values: np.ndarray):
        powers = np.cumprod(np.full(len(values) + 1, _HASH_BASE, np.uint64))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers[:-1], out=self._sums[1:])
        self._up_to_last = powers[::-1]
        self._back_from_last = np.uint64(pow(_HASH_BASE, -len(values), _HASH_MODULUS))

    def __call__(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        return (
            (self._sums[ends] - self._sums[starts])
            * self._up_to_last[starts]
            * self._back_from_last
        )


class WordRules:
    """Defines words as lowercased runs of Unicode letters, marks and digits. Each ideograph is a separate word."""

    def in_word(self, char: str) -> bool:
        return unicodedata.category(char)[0] in "LMN"

    def stands_alone(self, char: str) -> bool:
        return any(low <= ord(char) <= high for low, high in _UNSPACED_RANGES)

    def fold(self, char: str) -> str:
        return char.lower()[0]


class Words:
    """The words in a batch of texts, in order.

    The texts are concatenated into one buffer; ``starts`` and ``ends`` are offsets into it. Text ``t`` contains the
    words from ``bounds[t]`` to ``bounds[t + 1]``. Words are compared by the ``hashes`` of their normalised forms.
    """

    def __init__(self, texts: Sequence[str], rules: WordRules = WordRules()):
        self._codes = np.frombuffer(
            "\n".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
        ).astype(np.intp)
        self._alphabet = np.flatnonzero(np.bincount(self._codes))
        self.text_starts = sizes_to_offsets([len(text) + 1 for text in texts]) + 1

        is_word_char = self.per_char(rules.in_word, bool)
        is_joinable = self.per_char(
            lambda char: rules.in_word(char) and not rules.stands_alone(char), bool
        )
        is_boundary = ~(is_joinable[:-1] & is_joinable[1:])
        self.starts = np.flatnonzero(is_word_char[1:] & is_boundary) + 1
        self.ends = np.flatnonzero(is_word_char[:-1] & is_boundary) + 1

        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)
        self.text_no = np.repeat(np.arange(len(texts)), self.counts)
        self.opens_text = np.diff(self.text_no, prepend=-1) != 0
        self.hash_between = RangeHashes(
            self.per_char(lambda char: ord(rules.fold(char)) + 1, np.uint64)
        )
        self.hashes = self.hash_between(self.starts, self.ends)

    def __len__(self) -> int:
        return len(self.starts)

    def per_char(self, func: Callable[[str], int], dtype) -> np.ndarray:
        """Map ``func`` over every character in the buffer, calling it only once per distinct character."""
        lookup = np.zeros(self._alphabet[-1] + 1, dtype)
        lookup[self._alphabet] = [func(chr(code)) for code in self._alphabet]
        return lookup.take(self._codes)

    def previous(self, values: np.ndarray) -> np.ndarray:
        """Return the previous word's value for each word, or zero at the start of a text."""
        return np.roll(values, 1) * ~self.opens_text

    def following(self, values: np.ndarray) -> np.ndarray:
        """Return the next word's value for each word, or zero at the end of a text."""
        return np.roll(values * ~self.opens_text, -1)

    def runs(self, tags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last word indices of each maximal run of the same non-zero tag within a text."""
        is_tagged = tags != 0
        return (
            np.flatnonzero(is_tagged & (self.previous(tags) != tags)),
            np.flatnonzero(is_tagged & (self.following(tags) != tags)),
        )

    def offsets(self, first, last) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of the spans from word ``first`` to word ``last``, relative to their text."""
        text_start = self.text_starts[self.text_no[first]]
        return self.starts[first] - text_start, self.ends[last] - text_start

    def touching(self, text_idx: int, start: int, end: int) -> slice:
        """Return the slice of words that overlap a character span of the given text."""
        text_start, text_end = self.text_starts[text_idx : text_idx + 2]
        start, end = np.clip(
            [text_start + start, text_start + end], text_start, text_end
        )
        return slice(
            np.searchsorted(self.ends, start, "right"),
            np.searchsorted(self.starts, end),
        )
