"""Context cues that indicate PII, such as a title before a name. The tagger uses them as features."""

from collections.abc import Sequence

import numpy as np

from tickertone.llm.words import WordRules, Words, combine_hashes

LABELS = ("other", "name", "phone", "secret")

# Titles, greetings and bigrams that precede a name, in English, German, French and Spanish.
TITLES = (
    *("Mr", "Mrs", "Ms", "Miss", "Dr", "Prof", "Dear"),
    *("Herr", "Frau", "Monsieur", "Madame", "Mme", "Señor", "Señora", "Sra"),
)
INTRODUCTIONS = ("name is", "ich heiße", "m'appelle", "me llamo")
# Common nouns that follow a greeting or a title in place of a name.
ADDRESSEES = tuple(
    "All Applicant Chair Chairman Client Colleague Colleagues Customer Customers Director Doctor Editor Friend Friends"
    " Guest Guests Hiring Madam Manager Member Members Minister Parents President Presidente Präsident Reader Readers"
    " Sir Sirs Speaker Students Subscriber Support Team User Users Valued".split()
)
# Keywords that precede a phone number, and key names used in secret assignments.
PHONE_CUES = (
    "call",
    "cell",
    "fax",
    "mobile",
    "phone",
    "tel",
    "telephone",
    "telefon",
    "téléphone",
    "teléfono",
)
SECRET_CUES = (
    "apikey",
    "key",
    "passphrase",
    "passwd",
    "password",
    "pwd",
    "secret",
    "token",
)

# Bit flags for the character classes in a word and in the gap before it.
LOWER, UPPER, DIGIT = 1, 2, 4
_SPACE = 8
_JOINER = 16
_ASSIGNMENT = 32
_NUMBER_MARK = 64
_OTHER_GAP = 128
_GAP_CLASSES = {" ": _SPACE, "-_": _JOINER, "=:": _ASSIGNMENT, "()./+": _NUMBER_MARK}
_LEAST_PHONE_DIGITS, _LEAST_SECRET_CHARS = 7, 6


class Cues:
    """Per-word cue features.

    ``initial`` is the first character's class, ``mixture`` is a bitmask of all character classes in the word,
    ``is_title`` flags name cues, and ``announced`` is the index in ``LABELS`` of the label implied by a preceding cue.
    That label covers every word of a multi-word name, phone number or secret.
    """

    def __init__(self, words: Words):
        char_classes = words.per_char(_character_class, np.uint8)
        word_and_gap_flags = np.bitwise_or.reduceat(char_classes, words.starts)
        self.initial = char_classes[words.starts]
        self.mixture = word_and_gap_flags & (LOWER | UPPER | DIGIT)
        gap = words.previous(word_and_gap_flags - self.mixture)
        gap_length = words.starts - words.previous(words.ends)
        lengths = words.ends - words.starts

        def matches_any(keywords: Sequence[str]) -> np.ndarray:
            return np.isin(words.hashes, Words(keywords).hashes)

        bigram_hashes = combine_hashes(*Words(INTRODUCTIONS).hashes.reshape(-1, 2).T)
        self.is_title = matches_any(TITLES) | np.isin(
            combine_hashes(words.previous(words.hashes), words.hashes), bigram_hashes
        )
        is_name_like = (self.initial == UPPER) & ~self.is_title
        starts_name = words.previous(self.is_title) & is_name_like
        starts_name[starts_name] = ~np.isin(
            words.hashes[starts_name], Words(ADDRESSEES).hashes
        )
        name_runs = _assign_run_ids(
            starts_name,
            is_name_like & (gap_length == 1) & ((gap == _SPACE) | (gap == _JOINER)),
        )

        is_numeric = self.mixture == DIGIT
        continues_phone = (
            is_numeric
            & (gap_length <= 3)
            & (gap != 0)
            & (gap & (_ASSIGNMENT | _OTHER_GAP) == 0)
        )
        phone_runs = _assign_run_ids(
            words.previous(matches_any(PHONE_CUES)) & is_numeric, continues_phone
        )

        starts_secret = words.previous(matches_any(SECRET_CUES)) & (
            gap & _ASSIGNMENT != 0
        )
        secret_runs = _assign_run_ids(
            starts_secret,
            (gap_length == 1) & ((gap == _JOINER) | (gap == _NUMBER_MARK)),
        )

        self.announced = np.zeros(len(words), np.int8)
        self.announced[name_runs > 0] = LABELS.index("name")
        self.announced[_sum_per_run(phone_runs, lengths) >= _LEAST_PHONE_DIGITS] = (
            LABELS.index("phone")
        )
        is_secret = (_sum_per_run(secret_runs, lengths) >= _LEAST_SECRET_CHARS) & (
            _sum_per_run(secret_runs, self.mixture & DIGIT) > 0
        )
        self.announced[is_secret] = LABELS.index("secret")


def _assign_run_ids(is_start: np.ndarray, is_continuation: np.ndarray) -> np.ndarray:
    """Return each word's 1-based run id, or 0 outside runs. A run is a start word and its consecutive continuations."""
    last_boundary = np.maximum.accumulate(
        np.arange(len(is_start)) * (is_start | ~is_continuation)
    )
    return np.cumsum(is_start) * is_start[last_boundary]


def _sum_per_run(run_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return, for each word, the sum of ``values`` over its run, or 0 outside runs."""
    in_run_idx = np.flatnonzero(run_ids)
    return np.bincount(run_ids[in_run_idx], values[in_run_idx], minlength=1)[run_ids]


def _character_class(char: str) -> int:
    if not WordRules().in_word(char):
        return next(
            (gap_class for chars, gap_class in _GAP_CLASSES.items() if char in chars),
            _OTHER_GAP,
        )
    return (
        DIGIT
        if char.isdigit()
        else UPPER if char.isupper() else LOWER if char.isalpha() else 0
    )
