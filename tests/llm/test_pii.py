"""All names, addresses, numbers and secrets in these tests are synthetic."""

import hashlib
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import create_documents_df, prose
from tickertone.llm import queries
from tickertone.llm.pii import fit_on_synthetic_examples, mask_pii, detect_pii_spans
from tickertone.llm.pii_cues import LABELS
from tickertone.llm.pii_patterns import pattern_spans
from tickertone.llm.pii_tagger import WordGraph
from tickertone.llm.skip_chain import BeliefPropagation, Edges

FRAGMENTS = [
    *"@.+- (_aé019",
    "b.c",
    "a@b.c",
    "1.2",
    "0255",
    "256",
    "4111 1111",
    "4111111111111111",
]


@pytest.fixture(scope="module")
def tagger(spark):
    rows = [(doc_id, prose(doc_id).capitalize()) for doc_id in range(900)]
    return fit_on_synthetic_examples(create_documents_df(spark, [(None, None), *rows]))


def added(tagger, text):
    return [(kind, text[start:end]) for kind, start, end in tagger.find([text])[0][1]]


def reference_pii_spans(text):
    def extract_digits(value):
        return [int(char) for char in re.findall("[0-9]", value)]

    def is_luhn_valid(value):
        return (
            sum(
                int(char)
                for i, digit in enumerate(extract_digits(value)[::-1])
                for char in str(digit << i % 2)
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 13 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(value),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    matches = (
        (kind, match, is_valid)
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match, is_valid in matches if is_valid(match[0])
    ]


@settings(max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_pattern_spans_match_reference_regexes(fragments):
    assert pattern_spans(["".join(fragments)]) == [
        reference_pii_spans("".join(fragments))
    ]


@pytest.mark.parametrize(("skips", "error"), [([], 1e-5), ([(0, 3), (1, 5)], 0.02)])
def test_belief_propagation_is_exact_on_chain_and_approximate_with_loops(skips, error):
    rng = np.random.default_rng(9)
    scores = rng.normal(0, 1, (3, 6))
    tables = rng.normal(0, 0.6, (2, 3, 3))
    edges = [
        Edges(np.arange(5), np.arange(1, 6)),
        Edges(*np.array(skips, int).reshape(-1, 2).T),
    ]
    marginals = np.zeros((3, 6))
    pair_totals = np.zeros((3, 3))
    for labels in map(np.array, product(range(3), repeat=6)):
        edge_score = sum(
            table[labels[tails], labels[heads]].sum()
            for table, (tails, heads) in zip(tables, edges)
        )
        weight = np.exp(scores[labels, range(6)].sum() + edge_score)
        marginals[labels, range(6)] += weight
        np.add.at(pair_totals, (labels[:-1], labels[1:]), weight)
    beliefs = BeliefPropagation(scores, edges, tables, tolerance=1e-6)
    total_weight = marginals[:, 0].sum()
    assert np.abs(beliefs.marginals() - marginals / total_weight).max() < error
    assert np.abs(beliefs.pair_totals(0) - pair_totals / total_weight).max() < 5 * error


@pytest.mark.parametrize("surname", ["Okonwick", "Li", "Ng"])
@pytest.mark.parametrize("mentions", [1, 3, 200])
def test_honorific_evidence_propagates_to_all_mentions_in_same_document_only(
    tagger, mentions, surname
):
    without_title = (
        " ".join(f"{prose(seed, 30)} {surname}" for seed in range(mentions))
        + " "
        + prose(0, 5)
    )
    with_title = f"{without_title} Dr. {surname} {prose(1, 5)}"
    assert added(tagger, with_title) == [("name", surname)] * (mentions + 1)
    assert [
        len(result.added)
        for result in tagger.find([without_title, with_title, without_title])
    ] == [0, mentions + 1, 0]


def test_evidence_propagates_from_similar_mentions_and_pattern_spans(tagger):
    filler = f" {prose(2, 20)} "
    assert ("name", "Okonwicks") in added(
        tagger, filler.join(["", "Frau Okonwick", "Okonwicks", ""])
    )
    text_with_email = filler.join(
        ["", "tamsin.brevik@mail.example", "Tamsin Brevik", ""]
    )
    assert added(tagger, text_with_email) == [("name", "Tamsin Brevik")]
    assert added(tagger, filler.join(["", "+1 (202) 555-0143", "555-0143", ""])) == [
        ("phone", "555-0143")
    ]


def test_short_pattern_tokens_propagate_to_names_but_not_small_numbers(tagger):
    filler = f" {prose(2, 20)} "
    assert added(tagger, filler.join(["", "li.wu@mail.example", "Li Wu", ""])) == [
        ("name", "Li Wu")
    ]
    assert (
        added(tagger, filler.join(["", "+1 (202) 555-0143", "10.0.0.1", "1", "10", ""]))
        == []
    )


def test_model_detects_secrets_and_local_phone_numbers_without_false_positives(tagger):
    hex_token = "9f2c41d07be35a68c0d19e44f7a2b3c8"
    assert added(tagger, f'{prose(3, 9)} password = "{hex_token}" {prose(4, 9)}') == [
        ("secret", hex_token)
    ]
    assert added(tagger, f"{prose(3, 9)} call 202-555-0143 {prose(4, 9)}") == [
        ("phone", "202-555-0143")
    ]
    assert (
        added(
            tagger,
            f"{prose(3, 9)} 2024-05-17 commit {hex_token} on Monday 4111111111111112 "
            + "Again " * 500,
        )
        == []
    )


@pytest.mark.parametrize("repeats", [1, 3, 20, 200])
@pytest.mark.parametrize(
    "kind, cue, value",
    [
        ("secret", 'password = "{}"', "9f2c41d07be35a68c0d19e44"),
        ("secret", "API_KEY={}", "sk-ab12cd34ef"),
        ("secret", "secret: {}", "Qm7xT2/pLw9+Zr4Kd"),
        ("phone", "phone: {}", "030 12345678"),
        ("name", "Mr. {}", "Jory Ronan Tolbeck"),
    ],
)
def test_value_with_context_cue_is_fully_detected_at_every_occurrence(
    tagger, kind, cue, value, repeats
):
    filler = f" {prose(2, 12)} "
    assert added(
        tagger, filler.join(["", *[value] * repeats, cue.format(value), ""])
    ) == [(kind, value)] * (repeats + 1)


def test_ignores_common_nouns_after_greetings_and_words_with_name_prefix(tagger):
    filler = f" {prose(2, 12)} "
    assert (
        added(
            tagger,
            filler.join(
                ["Dear Customer,", "Customer Service", "Customs", "call 3 times", ""]
            ),
        )
        == []
    )
    mentions = [
        "",
        "Dr. Martin",
        "Martini",
        "Martinique",
        "Mr. Jory Ronan Tolbeck",
        "Tolbeck",
        "",
    ]
    assert [text for _, text in added(tagger, filler.join(mentions))] == [
        "Martin",
        "Jory Ronan Tolbeck",
        "Tolbeck",
    ]


@pytest.mark.parametrize(
    "text",
    [
        "Dr. Okon ba Okon de Okons",
        "Okon ba Okon de Okon",
        "token=a1b2c3d4 ba a1b2c3d4 Okon",
        "fax 030 1234567",
    ],
)
def test_model_spans_match_exact_inference(tagger, text):
    graph = WordGraph([text])
    scores = tagger.word_scores(graph)
    positions = range(len(graph.words))
    labellings = np.array(list(product(range(len(LABELS)), repeat=len(positions))))
    logits = scores[labellings, positions].sum(axis=1, dtype=float)
    for table, (tails, heads) in zip(tagger.tables, graph.edges):
        logits += table[labellings[:, tails], labellings[:, heads]].sum(axis=1)
    probabilities = np.exp(logits - logits.max()) / np.exp(logits - logits.max()).sum()
    marginals = [np.bincount(labellings[:, pos], probabilities) for pos in positions]
    word_marginals = zip(re.findall(r"\w+", text), marginals)
    expected = [
        (LABELS[1 + marginal[1:].argmax()], word)
        for word, marginal in word_marginals
        if marginal[0] < 0.5
    ]
    assert [
        (kind, word) for kind, span in added(tagger, text) for word in span.split()
    ] == expected


def test_flags_documents_where_belief_propagation_has_not_converged(spark, tagger):
    docs_df = create_documents_df(
        spark, [(1, "Dr. Okonwick " + "ba Okonwick " * 20), (2, "")]
    )
    assert [
        row.settled
        for row in sorted(detect_pii_spans(docs_df, tagger, max_sweeps=1).collect())
    ] == [False, True]
    assert all(row.settled for row in detect_pii_spans(docs_df, tagger).collect())


def test_edge_case_rows_and_code_point_offsets(spark, tagger):
    long_text = (
        prose(5, 150_000)
        + " "
        + "a" * 200_000
        + " "
        + "7" * 200_000
        + " 10.0.0.1 a@b.example"
    )
    rows = [
        (1, None),
        (2, ""),
        (None, "\N{GRINNING FACE}é 10.0.0.1"),
        *[(3, "+4222222222222")] * 2,
        (4, long_text),
    ]
    actual = detect_pii_spans(create_documents_df(spark, rows), tagger).collect()
    pattern_matches = {
        doc_id: [span[:3] for span in spans if span.by_pattern]
        for doc_id, spans, _ in actual
    }
    end = len(long_text)
    assert len(actual) == len(rows) and pattern_matches == {
        1: [],
        2: [],
        None: [("ip", 3, 11)],
        3: [("card", 1, 14), ("phone", 0, 14)],
        4: [("email", end - 11, end), ("ip", end - 20, end - 12)],
    }


def test_masking_replaces_only_pii_spans(spark, tagger):
    texts = [None, "", prose(6), "é +4222222222222, ba a@b.example de Mr. Okonwick fi"]
    actual = (
        create_documents_df(spark, enumerate(texts))
        .select("doc_id", mask_pii(F.col("text"), tagger))
        .collect()
    )
    assert [text for _, text in sorted(actual)] == [
        *texts[:3],
        "é [PHONE], ba [EMAIL] de Mr. [NAME] fi",
    ]


def test_empty_table(spark):
    empty_df = create_documents_df(spark, [])
    assert (
        detect_pii_spans(
            empty_df, fit_on_synthetic_examples(empty_df, max_examples=50)
        ).count()
        == 0
    )


def test_query_includes_pattern_spans_and_does_not_flag_clean_sample_documents(
    spark, sample_dir
):
    texts = dict(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    rows = queries.personal_data(spark, sample_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = reference_pii_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in expected]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        kinds = [kind for kind, _, _ in expected]
        assert list(row[1:5]) == [
            kinds.count(kind) for kind in ("email", "ip", "card", "phone")
        ]
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert bool(row.spans) == bool(expected or 'token = "' in texts[row.doc_id])
