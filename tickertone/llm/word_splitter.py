"""Fast pre-tokenization that minimises calls to the tokenizer's slow normaliser and pre-tokenizer."""

import re
import string
from collections.abc import Collection

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

_SPACE = ord(" ")
# The last two UTF-8 bytes of each non-ASCII whitespace character, packed into an integer.
_WIDE_SPACE_TAILS = [
    int.from_bytes(char.encode()[-2:], "big")
    for char in map(chr, range(128, 0x3001))
    if char.isspace()
]
# Latin, Greek and Cyrillic letters, none of which compose with another letter under Unicode normalisation.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x530))))
_PROBE_CHUNKS = ("It's", "  12.5%", " \n (so", " they'd", " say)", " ")


class WordSplitter:
    """Splits text into *chunks* at guaranteed word boundaries, and each chunk into words.

    The tokenizer's normaliser and pre-tokenizer remain the source of truth. They are probed once for the punctuation
    that ends a run of letters and for each letter's normalised form, so letter-only chunks need just a lookup table.
    """

    def __init__(self, tokenizer: Tokenizer, special_tokens: Collection[str]):
        self._normalizer = tokenizer.normalizer
        self._rule = tokenizer.pre_tokenizer
        if not self._splits_between(*_PROBE_CHUNKS) or " " in "".join(special_tokens):
            raise ValueError("the tokenizer must end a word at a space")
        delimiters = set(string.punctuation + "\n") - set("".join(special_tokens))
        delimiters = [
            ord(delimiter)
            for delimiter in delimiters
            if self._splits_between(" a", f"{delimiter}s")
        ]
        self._ends_letters = np.isin(range(256), delimiters)

        prefix = "".join(self._by_the_rules(" a")).removesuffix("a")
        probes = {letter: self._by_the_rules(f" a{letter}a") for letter in _LETTERS}
        char_map = {
            letter: words[0][len(prefix) + 1 : -1]
            for letter, words in probes.items()
            if len(words) == 1
        }
        self._spellings = str.maketrans({" ": prefix, **char_map})
        all_letters = "".join(char_map)
        can_use_fast_path = self._by_the_rules(f" {all_letters}") == [
            f" {all_letters}".translate(self._spellings)
        ]
        self._plain = re.compile(
            f" [{all_letters}]+" if can_use_fast_path and all_letters else "(?!)"
        )

    def words(self, chunk: str) -> list[str]:
        return (
            [chunk.translate(self._spellings)]
            if self._plain.fullmatch(chunk)
            else self._by_the_rules(chunk)
        )

    def chunks(self, texts: pa.Array) -> tuple[pa.ListArray, pa.Array]:
        """Split texts into dictionary-encoded chunks, returning the chunk indices per text and the dictionary."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        text_offsets = np.frombuffer(
            texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset
        )
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[
            text_offsets[0] : text_offsets[-1]
        ]
        text_offsets = text_offsets - text_offsets[0]

        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[2:-1] = (data[2:] == _SPACE) & (data[1:-1] > _SPACE)
        after_multibyte = np.flatnonzero(is_boundary[1:] & (data > 127)) + 1
        trailing_bytes = (
            data[after_multibyte - 2].astype(np.int32) << 8 | data[after_multibyte - 1]
        )
        is_boundary[after_multibyte[np.isin(trailing_bytes, _WIDE_SPACE_TAILS)]] = False
        before_delimiter = np.flatnonzero(self._ends_letters[data[1:]])
        is_boundary[
            before_delimiter[
                np.isin(data[before_delimiter], list(string.ascii_letters.encode()))
            ]
            + 1
        ] = True
        is_boundary[text_offsets] = True

        boundaries = np.flatnonzero(is_boundary)
        chunks = pa.Array.from_buffers(
            pa.large_binary(),
            len(boundaries) - 1,
            [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
        )
        chunks = chunks.dictionary_encode()
        return (
            pa.ListArray.from_arrays(
                np.searchsorted(boundaries, text_offsets), chunks.indices
            ),
            chunks.dictionary,
        )

    def _by_the_rules(self, text: str) -> list[str]:
        text = (
            text if self._normalizer is None else self._normalizer.normalize_str(text)
        )
        return [word for word, _ in self._rule.pre_tokenize_str(text)]

    def _splits_between(self, *parts: str) -> bool:
        return self._by_the_rules("".join(parts)) == [
            word for part in parts for word in self._by_the_rules(part)
        ]
