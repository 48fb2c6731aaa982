"""Detect licences in documents using matching statistics over a suffix automaton of licence texts."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.llm.batches import as_strings, map_blocks
from tickertone.llm.license_texts import PHRASES, TEMPLATES
from tickertone.llm.suffix_automaton import SuffixAutomaton
from tickertone.llm.words import WordRules, Words
from tickertone.schemas import require_columns

Catalogue = Sequence[tuple[str, str]]
"""A sequence of ``(label, text)`` pairs."""

_MAX_CATALOGUE_WORDS = 1_000_000
_MENTION_TYPE = pa.struct({"label": pa.string(), "word": pa.int64()})
_OFFSET_FIELDS = ("start", "end", "template_start", "template_end")
_SPAN_TYPE = pa.struct(
    {
        "label": pa.string(),
        "coverage": pa.float64(),
        **dict.fromkeys(_OFFSET_FIELDS, pa.int64()),
    }
)
_SCAN_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "mentions": pa.list_(_MENTION_TYPE),
        "spans": pa.list_(_SPAN_TYPE),
    }
)


def scan_licenses(
    docs: DataFrame,
    templates: Catalogue = TEMPLATES,
    phrases: Catalogue = PHRASES,
    min_match: int = 5,
    max_gap: int = 20,
    min_coverage: float = 0.6,
) -> DataFrame:
    """Scan each document (``doc_id``, ``text``) and return ``doc_id``, ``n_words``, ``mentions`` and ``spans``.

    Text is tokenised into runs of ASCII letters, digits and non-ASCII characters, with only A-Z lowercased. A mention
    holds the ``label`` and starting ``word`` index of a phrase occurrence. A span is an ordered chain of matches
    against one template. Each match covers at least ``min_match`` words or the whole template, and consecutive matches
    are at most ``max_gap`` words apart in both the document and the template. A span holds the ``label``, the fraction
    of template words matched (``coverage``, at least ``min_coverage``), the ``start`` and ``end`` offsets in the text,
    and the matched word range in the template. Spans over the same passage are deduplicated by keeping the one with
    the most matched words, breaking ties by coverage and then catalogue order.

    Null and empty texts have zero words. Duplicate rows and null ids are preserved, extra columns are dropped, and
    empty input yields an empty DataFrame. The catalogue is shipped in the task closure, so there is no shuffle.
    Texts are scanned in linear time and never truncated.
    """
    require_columns(docs, ["doc_id", "text"], "documents")
    scanner = _LicenseScanner(templates, phrases, min_match, max_gap, min_coverage)
    findings = map_blocks(
        F.col("text").cast("string"), scanner.scan, _SCAN_RESULT_TYPE, "scan_licenses"
    )
    return docs.select("doc_id", findings.alias("findings")).select(
        "doc_id", "findings.*"
    )


class _AsciiCaseFolder(WordRules):
    def in_word(self, char: str) -> bool:
        return char.isalnum() or not char.isascii()

    def stands_alone(self, char: str) -> bool:
        return False

    def fold(self, char: str) -> str:
        return char.lower() if char.isascii() else char


class _MatchChain(NamedTuple):
    """One or more ordered matches. Positions are word offsets into the text block and the template."""

    start: int
    end: int
    template_start: int
    template_end: int
    matched: int


class _LicenseScanner:
    def __init__(
        self,
        templates: Catalogue,
        phrases: Catalogue,
        min_match: int,
        max_gap: int,
        min_coverage: float,
    ):
        entries = [*dict.fromkeys(phrases), *templates]
        words = Words([text for _, text in entries], _AsciiCaseFolder())
        if len(words) > _MAX_CATALOGUE_WORDS:
            raise ValueError(
                f"scan for at most {_MAX_CATALOGUE_WORDS:,} words of licence text at a time"
            )
        word_ids, vocabulary = pd.factorize(words.hashes)
        self._vocabulary = pd.Index(vocabulary)
        self._automaton = SuffixAutomaton(
            ids.tolist() for ids in np.split(word_ids, words.bounds[1:-1])
        )
        self._labels = [label for label, _ in entries]
        self._sizes = words.counts.tolist()
        self._phrase_count = len(entries) - len(templates)
        self._min_match = min_match
        self._max_gap = max_gap
        self._min_coverage = min_coverage
        self._shortest = max(1, min([min_match, *filter(None, self._sizes)]))

    def scan(self, texts: pa.Array) -> pa.Array:
        words = Words(as_strings(texts), _AsciiCaseFolder())
        findings = [(count, [], []) for count in words.counts.tolist()]
        for text_idx, matches in groupby(
            self._matches(words), key=lambda match: words.text_no[match[1].start]
        ):
            _, mentions, spans = findings[text_idx]
            anchors = defaultdict(dict)
            for entry, match in matches:
                if entry >= self._phrase_count:
                    anchors[entry][match.start, match.template_start] = match
                elif match.matched == self._sizes[entry]:
                    mentions.append(
                        (self._labels[entry], match.start - words.bounds[text_idx])
                    )
            for entry, chain in self._best_chains(anchors):
                offsets = (
                    *words.offsets(chain.start, chain.end - 1),
                    chain.template_start,
                    chain.template_end,
                )
                spans.append(
                    (self._labels[entry], chain.matched / self._sizes[entry], *offsets)
                )
        return pa.array(findings, _SCAN_RESULT_TYPE)

    def _matches(self, words: Words) -> Iterator[tuple[int, _MatchChain]]:
        """Yield each sufficiently long match against a catalogue entry, re-emitting it on every one-word extension.

        An out-of-vocabulary word resets the automaton, so only runs of in-vocabulary words are streamed through it.
        """
        word_ids = self._vocabulary.get_indexer(words.hashes)
        run_first, run_last = words.runs(word_ids >= 0)
        is_long_enough = run_last - run_first + 1 >= self._shortest
        word_ids = word_ids.tolist()
        for start, stop in zip(
            run_first[is_long_enough].tolist(), (run_last[is_long_enough] + 1).tolist()
        ):
            for end, (state, length) in enumerate(
                self._automaton.matching_statistics(word_ids[start:stop]), start + 1
            ):
                if length < self._shortest:
                    continue
                for (entry, entry_end), size in self._automaton.occurrences(
                    state, length, self._shortest
                ).items():
                    if size >= self._min_match or size == self._sizes[entry]:
                        yield entry, _MatchChain(
                            end - size, end, entry_end - size, entry_end, size
                        )

    def _best_chains(
        self, anchors: dict[int, dict[tuple[int, int], _MatchChain]]
    ) -> list[tuple[int, _MatchChain]]:
        candidates = [
            (entry, chain)
            for entry, matches in anchors.items()
            for chain in _chain_matches(sorted(matches.values()), self._max_gap)
            if chain.matched >= self._min_coverage * self._sizes[entry]
        ]
        selected, covered_positions = [], set()
        for entry, chain in sorted(
            candidates, key=lambda item: (-item[1].matched, self._sizes[item[0]], item)
        ):
            positions = range(chain.start, chain.end)
            if 2 * len(covered_positions.intersection(positions)) < len(positions):
                selected.append((entry, chain))
                covered_positions.update(positions)
        return sorted(selected, key=lambda item: item[1])


def _chain_matches(
    matches: Sequence[_MatchChain], max_gap: int
) -> Iterator[_MatchChain]:
    """For each match against one template, yield the chain ending at that match with the most matched words."""
    active_chains = []
    for match in matches:
        active_chains = [
            chain for chain in active_chains if match.start - chain.end <= max_gap
        ]
        best = match
        for chain in active_chains:
            gain = match.matched - max(
                0, chain.end - match.start, chain.template_end - match.template_start
            )
            can_extend = (
                gain > 0 and match.template_start - chain.template_end <= max_gap
            )
            if can_extend and chain.matched + gain > best.matched:
                best = chain._replace(
                    end=match.end,
                    template_end=match.template_end,
                    matched=chain.matched + gain,
                )
        active_chains.append(best)
        yield best
