"""A linear-chain conditional random field (CRF) that tags words as inside or outside a span."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.llm.batches import as_strings, blocks
from tickertone.llm.learning import FeatureIndexer, bounded_sample, minimise
from tickertone.llm.words import Words, combine_hashes
from tickertone.schemas import require_columns
from tickertone.sources.workspace import staged

_STEM_LENGTHS = (5, 7)
_PASSAGE_WORDS = 16
_PASSAGE_CHARS = 1024
_L2_PENALTY = 0.02
_STEPS, _RATE = 40, 0.4
_MAX_SCORE = 30.0


def hash_word_forms(words: Words) -> list[np.ndarray]:
    """Hash each word and its prefixes, which serve as a language-independent approximation of its stem."""
    stems = [
        words.hash_between(words.starts, np.minimum(words.starts + n, words.ends))
        for n in _STEM_LENGTHS
    ]
    return [
        combine_hashes(form_idx, hashes)
        for form_idx, hashes in enumerate([words.hashes, *stems])
    ]


def _features(words: Words) -> list[np.ndarray]:
    return [
        *hash_word_forms(words),
        combine_hashes(words.previous(words.hashes), words.hashes),
    ]


class LinearChain:
    """A binary CRF with feature weights for the *inside* tag, a bias and a 2 x 2 transition matrix."""

    def __init__(self, indexer: FeatureIndexer, parameters: np.ndarray):
        self._space = indexer
        self.transitions = parameters[:4].reshape(2, 2)
        self._bias = parameters[4]
        self._weights = parameters[5:]

    def marginals(self, words: Words) -> np.ndarray:
        """Return each word's marginal probability of being inside a span, given its full text."""
        return compute_pairwise_marginals(
            self.word_scores(words), self.transitions, words.opens_text
        )[:, 1].sum(axis=0)

    def word_scores(self, words: Words) -> np.ndarray:
        """Return each word's emission score (unary log potential) for the *inside* tag."""
        return self._scores(self._space.numbers(_features(words)))

    def _scores(self, feature_ids: list[np.ndarray]) -> np.ndarray:
        return self._bias + sum(self._weights.take(ids) for ids in feature_ids)

    @classmethod
    def fit(cls, examples: DataFrame, max_passages: int = 8_000) -> "LinearChain":
        """Fit by maximum likelihood on examples with ``text`` and ``spans`` (a list of ``start``/``end`` offsets).

        Texts are split into 16-word passages. Up to ``max_passages`` distinct passages from each class (with and
        without a span) are sampled by hash and collected to the driver. Null texts and span lists are treated as
        empty. If the training data contains no spans, the model tags nothing.
        """
        require_columns(examples, ["text", "spans"], "labelled texts")
        passages = examples.select("text", "spans").mapInArrow(
            _split_into_passages, "text string, tags array<boolean>"
        )
        with staged(passages) as passages:
            has_span = F.array_contains("tags", True)
            strata = passages.filter(has_span), passages.filter(~has_span)
            sampled_dfs = [
                bounded_sample(df, F.xxhash64("text", "tags"), df.count(), max_passages)
                for df in strata
            ]
            sample = sampled_dfs[0].union(sampled_dfs[1]).toArrow().sort_by("text")
        tags = sample["tags"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        return cls.fit_words(Words(sample["text"].to_pylist()), tags)

    @classmethod
    def fit_words(cls, words: Words, tags: np.ndarray) -> "LinearChain":
        features = _features(words)
        indexer = FeatureIndexer(features, words.text_no, min_examples=2)
        feature_ids = indexer.numbers(features)
        transition_counts = np.bincount(2 * words.previous(tags) + tags, minlength=4)

        def compute_gradient(parameters: np.ndarray) -> np.ndarray:
            model = cls(indexer, parameters)
            probs = compute_pairwise_marginals(
                model._scores(feature_ids), model.transitions, words.opens_text
            )
            errors = probs[:, 1].sum(axis=0) - tags
            grads = (
                probs.sum(axis=2).ravel() - transition_counts,
                [errors.sum()],
                indexer.totals(feature_ids, errors),
            )
            return np.concatenate(grads) + _L2_PENALTY * (parameters - prior)

        prior = np.zeros(5 + len(indexer))
        prior[4] = -6.0
        return cls(indexer, minimise(compute_gradient, prior, _STEPS, _RATE))


def compute_pairwise_marginals(
    scores: np.ndarray, transitions: np.ndarray, is_text_start: np.ndarray
) -> np.ndarray:
    """Run forward-backward. Entry ``[a, b, t]`` is the probability that word t - 1 has tag a and word t has tag b.

    Each text is assumed to follow a word with tag 0. The transition into its first word is then independent of the
    previous tag, so all texts in a block can be processed as one chain without affecting each other.
    """
    potentials = np.empty((2, 2, len(scores)))
    potentials[:] = np.exp(transitions)[:, :, None]
    potentials[:, 1] *= np.exp(np.clip(scores, -_MAX_SCORE, _MAX_SCORE))
    text_starts = np.flatnonzero(is_text_start)
    potentials[1][:, text_starts] = potentials[0][:, text_starts]

    forward = _messages(potentials)[:, :-1]
    backward = _messages(potentials.transpose(1, 0, 2)[:, :, ::-1])[:, :-1][:, ::-1]
    marginals = forward[:, None] * potentials * backward[None]
    marginals /= marginals.sum(axis=(0, 1))
    marginals[0][:, text_starts] += marginals[1][:, text_starts]
    marginals[1][:, text_starts] = 0
    return marginals


def _messages(potentials: np.ndarray) -> np.ndarray:
    """Return the initial message and the normalised message after each transition.

    Multiplying adjacent potential matrices halves the chain at each recursion level, so a text of n words needs only
    O(log n) array operations.
    """
    length = potentials.shape[2]
    messages = np.ones((2, length + 1))
    if length:
        products = np.einsum(
            "abt,bct->act",
            potentials[:, :, : length - 1 : 2],
            potentials[:, :, 1::2],
            order="C",
        )
        messages[:, ::2] = _messages(products / products.sum(axis=(0, 1)))
        odd_messages = np.einsum(
            "at,abt->bt", messages[:, :length:2], potentials[:, :, ::2], order="C"
        )
        messages[:, 1::2] = odd_messages / odd_messages.sum(axis=0)
    return messages


def _split_into_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split texts into passages with one tag per word. Passages too long to be normal prose are split further."""
    schema = pa.schema({"text": pa.string(), "tags": pa.list_(pa.bool_())})
    for batch in batches:
        span_lists = iter(batch["spans"].to_pylist())
        for texts in map(as_strings, blocks(batch["text"])):
            words = Words(texts)
            tags = np.zeros(len(words), bool)
            for text_idx in range(len(texts)):
                for span in next(span_lists) or []:
                    tags[words.touching(text_idx, span["start"], span["end"])] = True
            positions = (
                np.arange(len(words)) - words.bounds[words.text_no]
            ) % _PASSAGE_WORDS
            chunk_ids = (
                words.ends - 1 - words.starts[np.arange(len(words)) - positions]
            ) // _PASSAGE_CHARS
            passage_starts = np.flatnonzero(
                (positions == 0) | (chunk_ids != words.previous(chunk_ids))
            )
            offsets = np.append(passage_starts, len(words))
            starts, ends = words.offsets(passage_starts, offsets[1:] - 1)
            passages = [
                texts[idx][start:end]
                for idx, start, end in zip(words.text_no[passage_starts], starts, ends)
            ]
            yield pa.record_batch(
                [passages, pa.ListArray.from_arrays(offsets, tags)], schema=schema
            )
