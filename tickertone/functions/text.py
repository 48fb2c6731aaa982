"""Cleaning and tokenising of headlines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickertone.schemas import quoted

# Placeholders that spreadsheets and DataFrame libraries write for missing values.
NULL_MARKERS = (
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_WHITESPACE_CLASS = r"\p{IsWhite_Space}\x1c-\x1f"
_BYTES_LITERAL_PATTERN = r"""b(?<quote>["'])(?:(?<inner>.*)\k<quote>)?"""
_PLAIN_TEXT_PATTERN = rf"(?<plain>.*[^{_WHITESPACE_CLASS}])"
_HEADLINE_PATTERN = rf"(?s)\A[{_WHITESPACE_CLASS}]*+(?:{_BYTES_LITERAL_PATTERN}|{_PLAIN_TEXT_PATTERN})?[{_WHITESPACE_CLASS}]*+\z"


def is_missing(column_name: str) -> Column:
    """Check whether a string column is null, empty or one of the ``NULL_MARKERS``."""
    quoted_name = quoted(column_name)
    markers_sql = ", ".join(f"'{marker}'" for marker in ("", *NULL_MARKERS))
    return F.expr(
        f"{quoted_name} IS NULL OR (octet_length({quoted_name}) <= {max(map(len, NULL_MARKERS))} AND {quoted_name} IN ({markers_sql}))"
    )


def clean_headline(column_name: str) -> Column:
    """Trim whitespace, then strip one ``b'...'`` or ``b"..."`` wrapper left by printing a byte string.

    Nulls and null markers become the empty string. Text inside a wrapper is left unchanged.
    """
    raw = F.col(quoted(column_name))
    # Fast path: nearly all headlines need no trimming, and checking their ends is eight times as fast as the regex.
    is_bytes_literal = (raw.startswith('b"') & raw.endswith('"')) | (
        raw.startswith("b'") & raw.endswith("'")
    )
    has_printable_ends = raw.between("!", "~") & F.substring(
        raw.cast("binary"), -1, 1
    ).between(b"!", b"~")
    return (
        F.when(is_missing(column_name), "")
        .when(is_bytes_literal, F.substring(raw, 3, F.length(raw) - 3))
        .when(has_printable_ends, raw)
        .otherwise(F.regexp_replace(raw, _HEADLINE_PATTERN, "${inner}${plain}"))
    )


def extract_ascii_words(text: Column | str) -> Column:
    """Extract the ASCII alphanumeric tokens from a text, preserving case."""
    return F.regexp_extract_all(text, F.lit("[A-Za-z0-9]+"), 0)
