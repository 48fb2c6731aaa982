"""Detect and mask PII using pattern matching and a skip-chain conditional random field."""

from collections.abc import Iterable
from itertools import cycle, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.llm.batches import as_strings, map_blocks
from tickertone.llm.learning import bounded_sample
from tickertone.llm.pii_cues import LABELS, Cues
from tickertone.llm.pii_examples import inject_synthetic_pii
from tickertone.llm.pii_patterns import PATTERN_KINDS, Span
from tickertone.llm.pii_tagger import PiiTagger
from tickertone.llm.skip_chain import MAX_SWEEPS
from tickertone.llm.words import Words
from tickertone.schemas import require_columns

PII_KINDS = tuple(dict.fromkeys((*PATTERN_KINDS, *LABELS[1:])))

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "by_pattern": pa.bool_(),
        }
    )
)
_RESULT_TYPE = pa.struct({"spans": _SPANS_TYPE, "settled": pa.bool_()})


def detect_pii_spans(
    docs: DataFrame, tagger: PiiTagger, max_sweeps: int = MAX_SWEEPS
) -> DataFrame:
    """Detect PII in each document (``doc_id``, ``text``), returning ``doc_id``, ``spans`` and ``settled``.

    Spans have ``kind``, ``start``, ``end`` and ``by_pattern``, and are sorted in ``PII_KINDS`` order, then by start.
    Patterns match email addresses, IP addresses, card numbers and international phone numbers; spans of different
    kinds may overlap. The tagger uses these matches as features and adds names, other phone numbers and secrets, but
    never removes a match. Each document is tagged whole, using memory proportional to its length, with no shuffle.
    ``settled`` is false if message passing did not converge within ``max_sweeps``; the last sweep's spans are used.

    Null and empty texts have no spans, and a word equally likely to be PII or not is left untagged. Duplicate rows get
    identical results, null ids are preserved, extra columns are dropped, and empty input produces empty output.
    """
    require_columns(docs, ["doc_id", "text"], "documents")

    def detect_batch(texts: pa.Array) -> pa.Array:
        results = []
        for pattern_spans, model_spans, converged in tagger.find(
            as_strings(texts), max_sweeps
        ):
            spans = [(*span, True) for span in pattern_spans] + [
                (*span, False) for span in model_spans
            ]
            results.append(
                (
                    sorted(spans, key=lambda span: (PII_KINDS.index(span[0]), span)),
                    converged,
                )
            )
        return pa.array(results, _RESULT_TYPE)

    findings = map_blocks(
        F.col("text").cast("string"), detect_batch, _RESULT_TYPE, "find_pii"
    )
    return docs.select("doc_id", findings.alias("findings")).select(
        "doc_id", "findings.*"
    )


def mask_pii(text: Column, tagger: PiiTagger, max_sweeps: int = MAX_SWEEPS) -> Column:
    """Replace each span found by ``detect_pii_spans`` with a placeholder such as ``[EMAIL]``. Nulls are preserved.

    Overlapping spans are merged into one placeholder, labelled with the kind of the span that starts first.
    """

    def mask_batch(texts: pa.Array) -> pa.Array:
        strings = as_strings(texts)
        findings = tagger.find(strings, max_sweeps)
        results = [
            _mask_spans(text, finding.matched + finding.added)
            for text, finding in zip(strings, findings)
        ]
        return pa.array(
            results, pa.string(), mask=texts.is_null().to_numpy(zero_copy_only=False)
        )

    return map_blocks(text.cast("string"), mask_batch, pa.string(), "mask_pii")


def fit_on_synthetic_examples(
    docs: DataFrame, max_examples: int = 2_000, passage_chars: int = 160
) -> PiiTagger:
    """Fit a tagger on ``max_examples`` passages from an unlabelled corpus (``text``).

    Passages of ``passage_chars`` characters are sampled by hash and injected with synthetic entities from
    ``pii_examples``. Passages are reused if the corpus is small, and empty strings are used if it is empty. If
    labelled data is available, pass a bounded sample of it to ``PiiTagger.fit`` instead.
    """
    require_columns(docs, ["text"], "documents")
    texts = (
        docs.selectExpr("CAST(text AS string)")
        .filter("text != ''")
        .withColumn("draw", F.xxhash64("text"))
    )
    start = (
        F.pmod("draw", F.greatest(F.length("text") - passage_chars + 1, F.lit(1))) + 1
    )
    passages = texts.select(
        "draw", F.substring("text", start.cast("int"), passage_chars).alias("passage")
    )
    sampled = as_strings(
        bounded_sample(passages, F.col("draw"), docs.count(), max_examples).toArrow()[
            "passage"
        ]
    )
    base_passages = islice(
        cycle(_drop_passages_with_cues([*dict.fromkeys(sampled)]) or [""]), max_examples
    )
    texts, spans = zip(
        *(
            inject_synthetic_pii(passage, seed)
            for seed, passage in enumerate(base_passages)
        )
    )
    return PiiTagger.fit(list(texts), spans)


def _drop_passages_with_cues(passages: list[str]) -> list[str]:
    """Drop passages where cues indicate PII. It would be labelled as non-PII, training the tagger to miss it."""
    words = Words(passages)
    flagged_indices = set(words.text_no[Cues(words).announced > 0])
    return [passage for i, passage in enumerate(passages) if i not in flagged_indices]


def _mask_spans(text: str, spans: Iterable[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span.start):
        if start >= cursor:
            parts += text[cursor:start], f"[{kind.upper()}]"
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
