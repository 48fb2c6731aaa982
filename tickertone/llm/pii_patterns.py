"""Rule-based detection of PII that a regex and a validator can identify reliably."""

import re
from collections.abc import Callable
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc


class Span(NamedTuple):
    kind: str
    start: int
    end: int


class _Rule(NamedTuple):
    pattern: str
    holds: Callable[[str], bool]
    # If no match starts at the beginning of this run, none can start inside it. Skipping it keeps the search linear.
    dead_run: str = "(?!)"


def _extract_digits(found: str) -> list[int]:
    return [int(char) for char in found if char.isdigit()]


def _is_ipv4_address(found: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in found.split(".")
    )


def _is_card_number(found: str) -> bool:
    digits = _extract_digits(found)
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


_RULES = {
    "email": _Rule(
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        bool,
        r"[A-Za-z0-9._%+-]+",
    ),
    "ip": _Rule(r"[0-9]+(?:\.[0-9]+){3}", _is_ipv4_address, r"[0-9]+"),
    "card": _Rule(r"[0-9](?:[ -]?[0-9])+", _is_card_number),
    "phone": _Rule(
        r"\+[0-9][ ().0-9-]+[0-9]", lambda found: 9 <= len(_extract_digits(found)) <= 15
    ),
}
PATTERN_KINDS = tuple(_RULES)


def pattern_spans(texts: list[str]) -> list[list[Span]]:
    """Return each text's leftmost non-overlapping matches per kind that pass validation, ordered by kind and start."""
    spans = [[] for _ in texts]
    text_array = pa.array(texts, pa.large_string())
    for kind, rule in _RULES.items():
        find_matches = re.compile(f"({rule.pattern})|{rule.dead_run}").finditer
        for text_idx in pc.indices_nonzero(
            pc.match_substring_regex(text_array, rule.pattern)
        ).to_pylist():
            matches = find_matches(texts[text_idx])
            spans[text_idx] += [
                Span(kind, *match.span())
                for match in matches
                if match[1] and rule.holds(match[1])
            ]
    return spans
