"""Blocking keys for fuzzy matching of 64-bit fingerprints, based on the binary Golay code.

It is a perfect code: each 23-bit word is within Hamming distance 3 of exactly one of 4,096 codewords. Decoding a word
and its single-bit flips gives one or six codeword indices. Two words that differ in at most two bits share an
index, because both are within one bit of an intermediate word (Berkovich and El-Qawasmeh, 2000).
"""

from itertools import combinations, product

import numpy as np

_GENERATOR_POLYNOMIAL = 0b110001110101
_LENGTH, _INDEX_BITS, _CHECK_BITS = 23, 12, 11
_NUM_NEARBY_CODEWORDS = 6
# Bit offset and width of the three fingerprint segments; each is zero-padded to a 23-bit word.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def _polynomial_remainders(words: np.ndarray) -> np.ndarray:
    for shift in reversed(range(_INDEX_BITS)):
        words = words ^ (words >> (shift + _CHECK_BITS) & 1) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words


def _build_correction_table() -> np.ndarray:
    """Map each syndrome to the XOR masks that turn a word's upper bits into nearby codeword indices, nearest first."""
    patterns = np.array(
        [
            sum(1 << bit for bit in bits)
            for n in range(4)
            for bits in combinations(range(_LENGTH), n)
        ]
    )
    errors = patterns[np.argsort(_polynomial_remainders(patterns))]
    bit_flips = np.array([0, *(1 << bit for bit in range(_LENGTH))])
    xor_masks = (
        bit_flips
        ^ errors[np.arange(len(errors))[:, None] ^ _polynomial_remainders(bit_flips)]
    ) >> _CHECK_BITS
    return np.array(
        [
            (list(dict.fromkeys(row)) * _NUM_NEARBY_CODEWORDS)[:_NUM_NEARBY_CODEWORDS]
            for row in xor_masks.tolist()
        ],
        np.int16,
    )


_PARITY_TABLE = _polynomial_remainders(
    np.arange(1 << _INDEX_BITS) << _CHECK_BITS
).astype(np.int16)
_CORRECTION_TABLE = _build_correction_table()


def find_nearby_codeword_indices(words: np.ndarray) -> np.ndarray:
    """Return six codeword indices per 23-bit word, nearest first. All are equal for a word close to its codeword."""
    upper_bits = words >> _CHECK_BITS
    syndromes = _PARITY_TABLE[upper_bits] ^ (words & ((1 << _CHECK_BITS) - 1))
    return upper_bits[:, None] ^ _CORRECTION_TABLE[syndromes]


def compute_blocking_keys(fingerprints: np.ndarray, max_distance: int) -> np.ndarray:
    """Return a row of keys per fingerprint. Fingerprints within ``max_distance`` bits (at most 8) share a key.

    A segment needs at least three bit errors to have no shared index, so by the pigeonhole principle all but
    ``max_distance // 3`` of the segments share one. Each key concatenates the indices of that many segments. The
    errors can be split evenly between the two fingerprints, so each needs an index other than its nearest in at most
    half as many segments as there are errors. A distance of 2 gives up to 16 keys of 36 bits.
    """
    indices = [
        find_nearby_codeword_indices(fingerprints >> offset & ((1 << width) - 1))
        for offset, width in _SEGMENTS
    ]
    segments_per_key = len(_SEGMENTS) - max_distance // 3
    keys = []
    for table_id, segments in enumerate(combinations(indices, segments_per_key)):
        for choices in product(range(_NUM_NEARBY_CODEWORDS), repeat=segments_per_key):
            if np.count_nonzero(choices) <= (max_distance + 1) // 2:
                key = table_id
                for segment, choice in zip(segments, choices):
                    key = key << _INDEX_BITS | segment[:, choice]
                keys.append(key)
    return np.stack(keys, axis=1)
