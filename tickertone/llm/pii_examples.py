"""Generate labelled training examples for an unlabelled corpus by injecting synthetic PII into its passages.

Real PII annotations are scarce and sensitive. The passages teach a tagger what the corpus looks like, and the
injected segments teach it cues, word shapes and repeated mentions. Non-PII look-alikes are added as hard negatives.
"""

import random
import re
import string
from collections.abc import Callable

from tickertone.llm.pii_cues import (
    ADDRESSEES,
    INTRODUCTIONS,
    LABELS,
    PHONE_CUES,
    SECRET_CUES,
    TITLES,
)
from tickertone.llm.pii_patterns import Span

# In templates, {name}, {phone} and {secret} are labelled as PII. In number formats, # stands for a digit.
_PHONE_FORMATS = ("(###) ###-####", "###-###-####", "###.###.####")
# These formats are ambiguous with other numbers, so they are only injected after a cue.
_CUED_PHONE_FORMATS = (
    "0## ########",
    "0### ### ####",
    "0# ## ## ## ##",
    "### ### ###",
    "0###/######",
    "##########",
)
_REPEAT_COUNTS = (0, 0, 1, 1, 2, 3, 4, 10)
_ASSIGNMENT_TEMPLATES = (
    ' = "{secret}"',
    "={secret}",
    ": {secret}",
    " = '{secret}'",
    '": "{secret}"',
)
_NON_PII_NUMBER_FORMATS = (
    "####-##-##",
    "##.##.####",
    "###,###",
    "####-####",
    "#.#",
    "#.#.##",
    "##:##",
    "###.###.###.###",
)
_NON_PII_PHRASES = (
    "on Monday",
    "in New York",
    "the United Nations",
    "Version",
    "Chapter",
    "a token of",
    "the key to",
)

Part = tuple[str, str]
"""A template and the value for its single placeholder."""


def inject_synthetic_pii(passage: str, seed: int) -> tuple[str, list[Span]]:
    """Insert one synthetic entity and one hard negative between words, and return the text and the entity's spans."""
    draw = random.Random(seed)
    # Passages can start mid-sentence, whereas documents usually start with a capital letter.
    passage = draw.choice((passage, passage[:1].upper() + passage[1:]))
    parts: list[Part] = [("{other}", word) for word in passage.split(" ")]
    generators: list[Callable[[random.Random], list[Part]]] = [
        draw.choice(
            (
                _generate_cued_name,
                _generate_cued_name,
                _generate_name_with_email,
                _generate_phone,
                _generate_cued_phone,
                _generate_secret,
            )
        ),
        draw.choice(
            (
                _generate_non_pii_names,
                _generate_non_pii_addressee,
                _generate_non_pii_numbers,
                _generate_non_pii_code,
            )
        ),
    ]
    for part in (part for generate in generators for part in generate(draw)):
        parts.insert(
            draw.randint(0, len(parts)),
            (part[0] + draw.choice(("", "", "", ",", ".", ".\n")), part[1]),
        )

    text, spans = "", []
    for template, value in parts:
        prefix, kind, suffix = re.split(r"[{}]", template)
        # Add a comma, because a capital or digit directly after an entity would look like its continuation.
        text += "," * (
            bool(spans)
            and spans[-1].end == len(text)
            and not (prefix + value)[:1].islower()
        )
        text += (" " if text[-1:].strip() else "") + prefix
        if kind in LABELS[1:]:
            spans.append(Span(kind, len(text), len(text) + len(value)))
        text += value + suffix
    return text, spans


def _generate_proper_noun(draw: random.Random) -> str:
    syllables = (
        draw.choice("bdfghjklmnprstvwz") + draw.choice("aeiouy")
        for _ in range(draw.randint(2, 4))
    )
    return ("".join(syllables) + draw.choice("klnrstx")).capitalize()


def _generate_number(draw: random.Random, number_format: str) -> str:
    return "".join(
        draw.choice(string.digits) if char == "#" else char for char in number_format
    )


def _generate_code(draw: random.Random) -> str:
    alphabet = draw.choice(("0123456789abcdef", string.ascii_letters + string.digits))
    halves = ("".join(draw.choices(alphabet, k=draw.randint(10, 24))) for _ in range(2))
    return draw.choice(string.digits).join(halves)


def _generate_uncued_mentions(draw: random.Random, names: list[str]) -> list[Part]:
    return [
        ("{name}", draw.choice([*names, " ".join(names)]))
        for _ in range(draw.choice(_REPEAT_COUNTS))
    ]


def _generate_cued_name(draw: random.Random) -> list[Part]:
    names = [_generate_proper_noun(draw) for _ in range(draw.randint(1, 3))]
    cue = draw.choice(TITLES + INTRODUCTIONS)
    return [
        (cue + draw.choice((" {name}", ". {name}")), " ".join(names)),
        *_generate_uncued_mentions(draw, names),
    ]


def _generate_name_with_email(draw: random.Random) -> list[Part]:
    names = [_generate_proper_noun(draw), _generate_proper_noun(draw)]
    email_template = f"{{name}}@{_generate_proper_noun(draw).lower()}.{draw.choice(('com', 'org', 'net', 'example'))}"
    return [
        (email_template, draw.choice("._").join(names).lower()),
        *_generate_uncued_mentions(draw, names)[:4],
    ]


def _generate_phone(draw: random.Random) -> list[Part]:
    number = _generate_number(draw, draw.choice(_PHONE_FORMATS))
    full_mention = "{phone}", draw.choice((f"+1 {number}", number))
    return [
        full_mention,
        *[("{phone}", draw.choice((number, number[-8:])))] * draw.randint(0, 2),
    ]


def _generate_cued_phone(draw: random.Random) -> list[Part]:
    number = _generate_number(draw, draw.choice(_PHONE_FORMATS + _CUED_PHONE_FORMATS))
    cue = draw.choice(PHONE_CUES) + draw.choice((" {phone}", ": {phone}", ". {phone}"))
    return [(cue, number), *[("{phone}", number)] * draw.choice(_REPEAT_COUNTS)]


def _generate_secret(draw: random.Random) -> list[Part]:
    secret = draw.choice(("", "", "", "sk-", "key_")) + _generate_code(draw)
    assignment = (
        draw.choice(("", "", "api_", "access_"))
        + draw.choice(SECRET_CUES)
        + draw.choice(_ASSIGNMENT_TEMPLATES)
    )
    return [(assignment, secret), *[("{secret}", secret)] * draw.choice(_REPEAT_COUNTS)]


def _generate_non_pii_addressee(draw: random.Random) -> list[Part]:
    addressee = draw.choice(ADDRESSEES)
    return [
        (draw.choice(TITLES) + " {other}", addressee),
        *[("{other}", addressee)] * draw.randint(0, 2),
    ]


def _generate_non_pii_names(draw: random.Random) -> list[Part]:
    name = " ".join(_generate_proper_noun(draw) for _ in range(draw.randint(1, 2)))
    return [
        ("{other}", draw.choice(_NON_PII_PHRASES)),
        *[("{other}", name)] * draw.randint(1, 4),
    ]


def _generate_non_pii_numbers(draw: random.Random) -> list[Part]:
    return [
        ("{other}", _generate_number(draw, fmt))
        for fmt in (draw.choice(_NON_PII_NUMBER_FORMATS), "#" * draw.randint(1, 20))
    ]


def _generate_non_pii_code(draw: random.Random) -> list[Part]:
    return [
        (
            draw.choice(
                ("{other}", "commit {other}", "checksum: {other}", 'id = "{other}"')
            ),
            _generate_code(draw),
        )
    ]
