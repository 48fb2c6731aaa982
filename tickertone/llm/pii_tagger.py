"""A skip-chain conditional random field (CRF) for PII tagging (Sutton and McCallum, 2004).

In addition to the edges between adjacent words, skip edges connect mentions of the same word within a document.
As a result, a name or secret that appears once with a cue, or a number that appears once in full, is also
recognised where it appears without that context.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tickertone.llm.learning import FeatureIndexer, minimise
from tickertone.llm.pii_cues import DIGIT, LABELS, UPPER, Cues
from tickertone.llm.pii_patterns import PATTERN_KINDS, Span, pattern_spans
from tickertone.llm.skip_chain import MAX_SWEEPS, BeliefPropagation, Edges
from tickertone.llm.words import Words, combine_hashes

# These three edge kinds are followed by one per label except the first, for mentions of words cued as that label.
_NEIGHBOURS, _PLAIN_MENTIONS, _MATCHED_MENTIONS = range(3)
_EDGE_KINDS = range(_MATCHED_MENTIONS + len(LABELS))
_TABLES_SHAPE = len(_EDGE_KINDS), len(LABELS), len(LABELS)
# The priors favour non-PII unless a word is cued or is another mention of a cued word. Both must be strong enough
# on their own, or a chain of uncued mentions longer than any seen in training would outweigh them.
_PRIOR_FOR_OTHER, _PRIOR_FOR_ANNOUNCED = 5.0, 30.0
# Rarer features would overfit to chance co-occurrences with a few entities.
_MIN_EXAMPLES = 8
_L2_PENALTY = 0.1
_STEPS, _RATE = 50, 0.4


class TaggingResult(NamedTuple):
    """A text's pattern-matched spans, the spans the model adds outside them, and whether inference converged."""

    matched: list[Span]
    added: list[Span]
    settled: bool


class WordGraph:
    """The words, features and CRF edges for a batch of texts."""

    def __init__(self, texts: list[str]):
        self.words = words = Words(texts)
        self.pattern_spans = pattern_spans(texts)
        self.matched = _spans_to_word_labels(
            words, self.pattern_spans, ("", *PATTERN_KINDS)
        )

        cues = Cues(words)
        lengths = words.ends - words.starts
        initial_class = cues.initial
        char_classes = cues.mixture
        self.announced = cue_labels = cues.announced * (self.matched == 0)
        length_bins = np.where(
            char_classes & DIGIT, np.minimum(lengths, 20), np.digitize(lengths, (2, 32))
        )
        shapes = length_bins << 6 | np.where(
            char_classes & DIGIT,
            DIGIT | (char_classes > DIGIT),
            initial_class << 3 | char_classes,
        )
        # Cued words get separate shape features, so uncued look-alikes do not count as evidence against them.
        self.features = self._features(
            shapes * len(LABELS) + cue_labels, cues.is_title, cue_labels
        )

        heads = np.flatnonzero(~words.opens_text)
        is_candidate = (
            (initial_class == UPPER) | (char_classes >= DIGIT) | (self.matched > 0)
        ) & ~cues.is_title
        # Short words repeat by chance, so only link alphabetic ones that are cued or matched in the same text.
        short_idx = np.flatnonzero(is_candidate & (lengths < 3))
        text_word_keys = combine_hashes(
            words.text_no[short_idx], words.hashes[short_idx]
        )
        has_evidence = ((cue_labels[short_idx] > 0) | (self.matched[short_idx] > 0)) & (
            char_classes[short_idx] < DIGIT
        )
        is_candidate[short_idx] = np.isin(text_word_keys, text_word_keys[has_evidence])
        self.edges = [
            Edges(heads - 1, heads),
            *self._skip_edges(np.flatnonzero(is_candidate), char_classes, cue_labels),
        ]

    def _features(
        self, shapes: np.ndarray, is_title: np.ndarray, cue_labels: np.ndarray
    ) -> list[np.ndarray]:
        words = self.words
        gap_start = np.maximum(
            words.previous(words.ends), words.text_starts[words.text_no]
        )
        next_start = np.append(words.starts, words.text_starts[-1])[1:]
        gap_end = np.minimum(next_start, words.text_starts[words.text_no + 1] - 1)
        gap_before = words.hash_between(gap_start, words.starts)
        gap_after = words.hash_between(words.ends, gap_end)
        left_context = combine_hashes(shapes, gap_before)
        right_context = combine_hashes(shapes, gap_after)
        observations = (
            (words.hashes,),
            (shapes, self.matched),
            (shapes, words.previous(words.hashes * ~is_title)),
            (left_context,),
            (left_context, words.previous(shapes)),
            (right_context, words.following(shapes), self.matched),
            (cue_labels,),
        )
        return [combine_hashes(kind, *parts) for kind, parts in enumerate(observations)]

    def _skip_edges(
        self, candidates: np.ndarray, char_classes: np.ndarray, cue_labels: np.ndarray
    ) -> list[Edges]:
        """Link each mention to the next one only, which keeps the edge count below the word count.

        Words are compared ignoring case and a trailing s, to cover possessives and plurals. All mentions of a
        word share one potential table, selected by the strongest evidence at any of them.
        """
        words = self.words
        starts = self.words.starts[candidates]
        ends = self.words.ends[candidates]
        ends_in_s = words.hash_between(ends - 1, ends) == Words(["s"]).hashes
        ends = ends - (
            ends_in_s & (ends - starts > 3) & (char_classes[candidates] < DIGIT)
        )
        _, groups = np.unique(
            combine_hashes(words.text_no[candidates], words.hash_between(starts, ends)),
            return_inverse=True,
        )
        edge_kinds = np.full(len(candidates), _PLAIN_MENTIONS)
        edge_kinds[groups[self.matched[candidates] > 0]] = _MATCHED_MENTIONS
        np.maximum.at(
            edge_kinds,
            groups,
            (_MATCHED_MENTIONS + cue_labels[candidates]) * (cue_labels[candidates] > 0),
        )

        order = np.argsort(groups, kind="stable")
        mentions, groups = candidates[order], groups[order]
        edge_masks = [
            (groups[:-1] == groups[1:]) & (edge_kinds[groups[1:]] == kind)
            for kind in _EDGE_KINDS[1:]
        ]
        return [Edges(mentions[:-1][mask], mentions[1:][mask]) for mask in edge_masks]


class PiiTagger:
    """A CRF tagger with feature weights per label and a potential table per edge kind."""

    def __init__(self, indexer: FeatureIndexer, parameters: np.ndarray):
        tables, weights = np.split(
            parameters.astype(np.float32), [np.prod(_TABLES_SHAPE)]
        )
        self._space = indexer
        self.tables = tables.reshape(_TABLES_SHAPE)
        self._bias = weights[: len(LABELS)]
        self._weights = weights[len(LABELS) :].reshape(-1, len(LABELS))

    def find(
        self, texts: list[str], max_sweeps: int = MAX_SWEEPS
    ) -> list[TaggingResult]:
        graph = WordGraph(texts)
        beliefs = BeliefPropagation(
            self.word_scores(graph), graph.edges, self.tables, max_sweeps=max_sweeps
        )
        marginals = beliefs.marginals()
        converged = ~np.isin(range(len(texts)), graph.words.text_no[beliefs.unsettled])
        labels = np.zeros(len(graph.words), np.int8)
        pii_idx = np.flatnonzero((marginals[0] < 0.5) & (graph.matched == 0))
        labels[pii_idx] = 1 + marginals[1:, pii_idx].argmax(axis=0)

        predicted_spans = [[] for _ in texts]
        first_words, last_words = graph.words.runs(labels)
        for word_idx, start, end in zip(
            first_words, *graph.words.offsets(first_words, last_words)
        ):
            predicted_spans[graph.words.text_no[word_idx]].append(
                Span(LABELS[labels[word_idx]], int(start), int(end))
            )
        return list(
            map(TaggingResult, graph.pattern_spans, predicted_spans, converged.tolist())
        )

    def word_scores(self, graph: WordGraph) -> np.ndarray:
        """Return the unary log potentials from each word's features, with one row per label."""
        return self._scores(self._space.numbers(graph.features))

    def _scores(self, feature_ids: list[np.ndarray]) -> np.ndarray:
        return (
            sum(self._weights.take(ids, axis=0) for ids in feature_ids).T
            + self._bias[:, None]
        )

    @classmethod
    def fit(cls, texts: list[str], spans: Sequence[Sequence[Span]]) -> "PiiTagger":
        """Maximise the likelihood of annotated texts, with expectations from loopy belief propagation."""
        graph = WordGraph(texts)
        labels = _spans_to_word_labels(graph.words, spans, LABELS)
        one_hot = np.eye(len(LABELS))[labels].T
        indexer = FeatureIndexer(graph.features, graph.words.text_no, _MIN_EXAMPLES)
        feature_ids = indexer.numbers(graph.features)
        observed_pairs = np.array(
            [one_hot[:, tails] @ one_hot[:, heads].T for tails, heads in graph.edges]
        )

        # Do not reward label agreement between mentions without evidence: repetition alone must not imply an entity.
        trainable = np.ones(_TABLES_SHAPE)
        trainable[_PLAIN_MENTIONS] -= np.eye(len(LABELS))

        def compute_gradient(parameters: np.ndarray) -> np.ndarray:
            model = cls(indexer, parameters)
            beliefs = BeliefPropagation(
                model._scores(feature_ids), graph.edges, model.tables
            )
            residuals = beliefs.marginals() - one_hot
            pair_grads = (
                np.array([beliefs.pair_totals(kind) for kind in _EDGE_KINDS])
                - observed_pairs
            ) * trainable
            pair_grads[1:] = pair_grads[1:] + pair_grads[1:].transpose(0, 2, 1)
            # Use "other" as the reference class, so evidence for one label does not support the rest.
            feature_grads = np.stack(
                [
                    np.zeros(len(indexer)),
                    *(indexer.totals(feature_ids, row) for row in residuals[1:]),
                ],
                axis=1,
            )
            gradient = np.concatenate(
                [pair_grads.ravel(), residuals.sum(axis=1), feature_grads.ravel()]
            )
            return gradient + _L2_PENALTY * (parameters - prior)

        prior = np.zeros(trainable.size + (1 + len(indexer)) * len(LABELS))
        pii_labels = np.arange(1, len(LABELS))
        agreement_idx = np.ravel_multi_index(
            (_MATCHED_MENTIONS + pii_labels, pii_labels, pii_labels), _TABLES_SHAPE
        )
        prior[trainable.size], prior[agreement_idx] = (
            _PRIOR_FOR_OTHER,
            _PRIOR_FOR_ANNOUNCED,
        )
        feature_priors = prior[trainable.size + len(LABELS) :].reshape(
            len(indexer), len(LABELS)
        )
        is_cued = (graph.announced > 0) & (feature_ids[-1] > 0)
        feature_priors[feature_ids[-1][is_cued], graph.announced[is_cued]] = (
            _PRIOR_FOR_ANNOUNCED
        )
        return cls(indexer, minimise(compute_gradient, prior, _STEPS, _RATE))


def _spans_to_word_labels(
    words: Words, spans: Sequence[Sequence[Span]], kinds: Sequence[str]
) -> np.ndarray:
    """Label each word with the index in ``kinds`` of the span that overlaps it, or 0 if there is none."""
    labels = np.zeros(len(words), np.int8)
    for text_idx, text_spans in enumerate(spans):
        for kind, start, end in text_spans:
            labels[words.touching(text_idx, start, end)] = kinds.index(kind)
    return labels
