"""Toxic span detection and document scoring with a linear-chain conditional random field."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.llm.batches import as_strings, map_blocks
from tickertone.llm.learning import bounded_sample
from tickertone.llm.linear_chain import LinearChain, hash_word_forms
from tickertone.llm.words import Words, combine_hashes
from tickertone.schemas import require_columns
from tickertone.sources.workspace import staged

_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_EVIDENCE_TYPE = pa.struct(
    {
        "toxic_words": pa.float64(),
        "peak": pa.float64(),
        "n_words": pa.int64(),
        "spans": _SPANS_TYPE,
    }
)

# Marginals below this are excluded from a document's sum, so that length alone cannot make it score as toxic.
_NEGLIGIBLE_MARGINAL = 0.02
_NUM_MINHASHES = 4
_MIN_LOG_LIKELIHOOD_RATIO = 11.0
_MIN_LIFT = 10.0
# Distinct words with the same stem each count towards that stem, capped to limit the influence of a single text.
_MAX_OCCURRENCES = 3
_LABELLING_PASSES = 2


@dataclass(frozen=True)
class ToxicityModel:
    """A span tagger and the logistic regression weights that convert its marginals into a document score."""

    tagger: LinearChain
    weights: tuple[float, ...]

    def evidence(self, text: Column) -> Column:
        """Return a struct of the marginals' sum (``toxic_words``) and maximum (``peak``), ``n_words`` and toxic ``spans``."""
        return _extract_evidence(self.tagger, text)

    def score(self, evidence: Column) -> Column:
        log_odds = sum(
            weight * feature
            for weight, feature in zip(self.weights, _document_features(evidence))
        )
        return F.when(evidence.n_words > 0, 1 / (1 + F.exp(-log_odds))).otherwise(0.0)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score documents (``doc_id``, ``text``), returning ``doc_id``, ``score`` (0 to 1), ``toxic_words`` and ``spans``.

    The score depends only on the text, which is never truncated. A span is a run of words that each have a toxicity
    probability above 0.5. Null texts and texts without words score 0. Duplicate rows get the same score, null ids are
    preserved, extra columns are dropped, and empty input gives empty output. Does not shuffle.
    """
    require_columns(docs, ["doc_id", "text"], "documents")
    tagged = docs.select("doc_id", model.evidence(F.col("text")).alias("found"))
    return tagged.select(
        "doc_id",
        model.score(F.col("found")).alias("score"),
        "found.toxic_words",
        "found.spans",
    )


def drop_toxic_documents(
    docs: DataFrame, model: ToxicityModel, threshold: float
) -> DataFrame:
    """Keep the rows whose ``score_toxicity`` score is below ``threshold``, preserving all columns."""
    require_columns(docs, ["text"], "documents")
    return docs.where(model.score(model.evidence(F.col("text"))) < threshold)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_per_class: int = 10_000,
    tagger: LinearChain | None = None,
) -> ToxicityModel:
    """Fit a toxicity model on documents (``doc_id``, ``text``) and their labels (``doc_id``, ``toxic``: 0 or 1).

    Samples at most ``max_per_class`` labelled ids per class by hash, then removes near-duplicates from the sample.
    If annotated spans are available, fit a ``LinearChain`` on them and pass it as ``tagger``. Otherwise word labels
    are derived from the document labels: a word is toxic if it or its stem is significantly, and at least ten times,
    more frequent in toxic documents. A second pass over the toxic documents that contain no such word picks up
    insults in underrepresented languages. All selected words and stems are collected to the driver; the sample
    bounds their number.

    Null ids, null labels and labels without a document are ignored. An id with conflicting labels is toxic, and an id
    with multiple texts uses the first in sort order. Without toxic examples, every score is near 0.
    """
    require_columns(docs, ["doc_id", "text"], "documents")
    require_columns(labels, ["doc_id", "toxic"], "labels")
    labels = (
        labels.select("doc_id", F.col("toxic").cast("boolean"))
        .dropna()
        .groupBy("doc_id")
    )
    labels = labels.agg(F.bool_or("toxic").alias("toxic")).join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )

    with staged(labels) as labels:
        class_counts = dict(labels.groupBy("toxic").count().collect())
        clean_labels, toxic_labels = (
            bounded_sample(
                labels.where(labels.toxic == label),
                F.xxhash64("doc_id"),
                class_counts.get(label, 0),
                max_per_class,
            )
            for label in (False, True)
        )
        sampled_labels = F.broadcast(clean_labels.union(toxic_labels))
        texts = docs.select("doc_id", F.col("text").cast("string")).join(
            sampled_labels, "doc_id"
        )
        texts = texts.groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))

        with staged(
            texts.withColumn("families", _minhash_signature(F.col("text")))
        ) as sample:
            with staged(_select_representative_ids(sample)) as representative_ids:
                sample = sample.join(
                    F.broadcast(representative_ids), "doc_id", "left_semi"
                )
                tagger = tagger or _fit_on_derived_spans(sample)
                tagged = sample.select(
                    "doc_id",
                    "toxic",
                    _extract_evidence(tagger, F.col("text")).alias("found"),
                )
                rows = sorted(
                    tagged.select(
                        "doc_id", "toxic", F.array(*_document_features(F.col("found")))
                    ).collect()
                )
    class_weights = {
        label: max(1.0, count / max_per_class) for label, count in class_counts.items()
    }
    weighted_rows = [
        (class_weights[label], label, *features) for _, label, features in rows
    ]
    return ToxicityModel(tagger, _fit_logistic_weights(weighted_rows))


def _document_features(evidence: Column) -> list[Column]:
    density = evidence.toxic_words / F.greatest(evidence.n_words, F.lit(1))
    return [
        F.lit(1.0),
        evidence.peak,
        F.log1p(evidence.toxic_words),
        F.log1p(100 * density),
    ]


def _fit_logistic_weights(rows: list[tuple[float, ...]]) -> tuple[float, ...]:
    """Fit (sample weight, label, features) rows by damped Newton's method, with a weak prior that toxicity is rare."""
    prior = np.array([-4.0, 0.0, 3.0, 0.0])
    data = np.array(rows, np.float64).reshape(-1, 2 + len(prior))
    sample_weights = data[:, 0]
    labels = data[:, 1]
    features = data[:, 2:]
    weights, l2_penalty = prior.copy(), 0.3
    for _ in range(100):
        probs = 0.5 + 0.5 * np.tanh(features @ weights / 2)
        gradient = features.T @ (sample_weights * (probs - labels)) + l2_penalty * (
            weights - prior
        )
        hessian = features.T * (
            sample_weights * probs * (1 - probs)
        ) @ features + l2_penalty * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1.0, np.abs(step).max())
    return tuple(weights.tolist())


def _extract_evidence(tagger: LinearChain, text: Column) -> Column:
    def tag_texts(texts: pa.Array) -> pa.Array:
        words = Words(as_strings(texts))
        marginals = tagger.marginals(words)
        peaks = np.zeros(len(texts))
        np.maximum.at(peaks, words.text_no, marginals)
        thresholded = marginals * (marginals >= _NEGLIGIBLE_MARGINAL)
        totals = np.bincount(words.text_no, thresholded, len(texts)).astype(np.float64)
        return pa.StructArray.from_arrays(
            [totals, peaks, words.counts, _tags_to_spans(words, marginals > 0.5)],
            type=_EVIDENCE_TYPE,
        )

    return map_blocks(text.cast("string"), tag_texts, _EVIDENCE_TYPE, "tag_toxic_spans")


def _tags_to_spans(words: Words, tags: np.ndarray) -> pa.Array:
    first, last = words.runs(tags)
    spans = pa.StructArray.from_arrays(
        words.offsets(first, last), type=_SPANS_TYPE.value_type
    )
    return pa.ListArray.from_arrays(np.searchsorted(first, words.bounds), spans)


def _minhash_signature(text: Column) -> Column:
    """Compute a short MinHash signature over word trigrams. Near-duplicates are very likely to share a hash."""

    def compute_signatures(texts: pa.Array) -> pa.Array:
        words = Words(as_strings(texts))
        trigrams = combine_hashes(
            words.previous(words.hashes), words.hashes, words.following(words.hashes)
        )
        signatures = np.full((_NUM_MINHASHES, len(texts)), np.iinfo(np.int64).max)
        for seed, row in enumerate(signatures):
            np.minimum.at(
                row, words.text_no, combine_hashes(seed, trigrams).view(np.int64)
            )
        return pa.array(signatures.T.tolist(), pa.list_(pa.int64()))

    return map_blocks(text, compute_signatures, pa.list_(pa.int64()), "family_hashes")


def _select_representative_ids(sample: DataFrame) -> DataFrame:
    """Deduplicate each class by keeping the ids that are the smallest in all of their MinHash buckets.

    Otherwise, duplicates of a single toxic text would make all of its words appear toxic.
    """
    hashes = sample.select(
        "doc_id", "toxic", F.posexplode("families").alias("seed", "family")
    )
    bucket_min_ids = hashes.groupBy("toxic", "seed", "family").agg(
        F.min("doc_id").alias("doc_id")
    )
    return (
        bucket_min_ids.groupBy("doc_id")
        .count()
        .where(F.col("count") == _NUM_MINHASHES)
        .select("doc_id")
    )


def _fit_on_derived_spans(sample: DataFrame) -> LinearChain:
    """Fit a tagger on weak labels: words with a form that distinguishes toxic documents from clean ones."""
    toxic_forms = _find_discriminative_forms(sample)

    def label_spans(texts: pa.Array) -> pa.Array:
        words = Words(as_strings(texts))
        return _tags_to_spans(words, _has_any(hash_word_forms(words), toxic_forms))

    # Materialise the examples so that labelling and passage splitting do not need two Python workers per task.
    with staged(
        sample.select(
            "text",
            map_blocks("text", label_spans, _SPANS_TYPE, "label_words").alias("spans"),
        )
    ) as examples:
        return LinearChain.fit(examples)


def _has_any(forms: list[np.ndarray], target_forms: pd.Index) -> np.ndarray:
    return np.any([target_forms.get_indexer(form) >= 0 for form in forms], axis=0)


def _find_discriminative_forms(sample: DataFrame) -> pd.Index:
    """Find toxic word forms. Each pass compares clean documents with toxic ones that contain no form found so far."""
    clean_docs = sample.where("NOT toxic")
    toxic_docs = sample.where("toxic")
    clean_count = clean_docs.count()
    toxic_forms = pd.Index([], dtype=np.uint64)
    clean_form_counts = (
        clean_docs.select(F.explode(_form_occurrences(toxic_forms)).alias("form"))
        .groupBy("form")
        .count()
    )
    with staged(
        clean_form_counts.withColumnRenamed("count", "in_clean")
    ) as background_counts:
        for _ in range(_LABELLING_PASSES):
            with staged(
                toxic_docs.select(
                    "doc_id", _form_occurrences(toxic_forms).alias("forms")
                )
            ) as doc_forms:
                new_forms = _select_significant_forms(
                    doc_forms.where("size(forms) > 0"), background_counts, clean_count
                )
                toxic_forms = toxic_forms.union(
                    pd.Index(new_forms.toArrow()["form"].to_numpy().view(np.uint64))
                )
    return toxic_forms


def _form_occurrences(known_forms: pd.Index) -> Column:
    """List each form in a text once per distinct word that has it, up to ``_MAX_OCCURRENCES`` times.

    Texts that contain any of ``known_forms`` get an empty list.
    """

    def extract_forms(texts: pa.Array) -> pa.Array:
        words = Words(as_strings(texts))
        forms = hash_word_forms(words)
        in_unmatched_text = ~np.isin(
            words.text_no, words.text_no[_has_any(forms, known_forms)]
        )
        word_mask = (
            in_unmatched_text
            & ~pd.Index(combine_hashes(words.text_no, words.hashes)).duplicated()
        )
        values = np.stack(forms, axis=1)[word_mask].ravel()
        text_idx = np.repeat(words.text_no[word_mask], len(forms))
        keys = combine_hashes(text_idx, values)
        exceeds_cap = np.ones(len(values), bool)
        for _ in range(_MAX_OCCURRENCES):
            exceeds_cap[np.flatnonzero(exceeds_cap)] = pd.Index(
                keys[exceeds_cap]
            ).duplicated()
        offsets = np.searchsorted(text_idx[~exceeds_cap], np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(offsets, values[~exceeds_cap].view(np.int64))

    return map_blocks("text", extract_forms, pa.list_(pa.int64()), "word_forms")


def _select_significant_forms(
    toxic_docs: DataFrame, background_counts: DataFrame, clean_count: int
) -> DataFrame:
    """Select the forms that occur in multiple toxic documents and significantly more often than in clean ones."""
    toxic_count = toxic_docs.count()
    toxic_share = (toxic_count + 0.5) / (toxic_count + clean_count + 1)
    counts = (
        toxic_docs.select("doc_id", F.explode("forms").alias("form"))
        .groupBy("form")
        .agg(
            F.count("*").alias("in_toxic"),
            (F.min("doc_id") < F.max("doc_id")).alias("is_shared"),
        )
        .where("is_shared")
        .join(background_counts, "form", "left")
    )
    toxic_freq = F.col("in_toxic")
    clean_freq = F.coalesce("in_clean", F.lit(0))
    log_likelihood_ratio = sum(
        F.coalesce(
            observed * F.log(observed / (toxic_freq + clean_freq) / share), F.lit(0.0)
        )
        for observed, share in (
            (toxic_freq, toxic_share),
            (clean_freq, 1 - toxic_share),
        )
    )
    meets_min_lift = toxic_freq / toxic_share >= _MIN_LIFT * clean_freq / (
        1 - toxic_share
    )
    significant = counts.where(
        meets_min_lift
        & (toxic_freq > clean_freq)
        & (log_likelihood_ratio >= _MIN_LOG_LIKELIHOOD_RATIO)
    )
    return significant.select("form")
