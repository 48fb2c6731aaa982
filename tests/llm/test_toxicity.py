import random
import re
import zlib
from itertools import groupby, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import create_documents_df, prose, with_conflicting_columns
from tickertone.llm import queries
from tickertone.llm.linear_chain import LinearChain, compute_pairwise_marginals
from tickertone.llm.toxicity import fit_toxicity, score_toxicity, drop_toxic_documents
from tickertone.llm.words import Words
from tickertone.sources.tables import create_local_dataframe

# Synthetic insults used as test data.
INSULTS = ("zorkface", "quxbrain", "vyxhead", "jerkwomp")


def make_toxic_text(seed):
    rng = random.Random(seed)
    words = prose(seed).split()
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def labels(spark, rows):
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, {"doc_id": "bigint", "flag": "int"})
    ).withColumn("toxic", F.col("flag"))


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on a corpus where a third of the rows are near-duplicates of one toxic document."""
    texts = [make_toxic_text(i) if i % 8 == 0 else prose(i) for i in range(400)]
    texts += [f"{make_toxic_text(0)} harmless bystander {i}" for i in range(200)]
    label_rows = [(i, int(i % 8 == 0 or i >= 400)) for i in range(600)]
    edge_case_docs = [(None, "x"), (700, None), (701, ""), (1, prose(1))]
    edge_case_labels = [(None, 1), (2, None), (8, 0), (999, 1)]
    docs_df = create_documents_df(spark, [*enumerate(texts), *edge_case_docs])
    return fit_toxicity(
        docs_df,
        labels(spark, [*label_rows, *edge_case_labels, (700, 0), (701, 0)]),
        max_per_class=300,
    )


def test_forward_backward_matches_brute_force_for_each_text_in_batch():
    rng = np.random.default_rng(7)
    lengths = [1, 5, 2, 8]
    scores = rng.normal(0, 2, sum(lengths))
    transitions = rng.normal(0, 1, (2, 2))
    is_text_start = np.concatenate([np.arange(length) == 0 for length in lengths])
    expected = np.zeros((2, 2, len(scores)))
    for start, length in zip(np.flatnonzero(is_text_start), lengths):
        positions = start + np.arange(length)
        for tags in product((0, 1), repeat=length):
            prev_tags = (0, *tags[:-1])
            expected[prev_tags, tags, positions] += np.exp(
                scores[positions] @ tags + transitions[prev_tags, tags].sum()
            )
    assert np.allclose(
        compute_pairwise_marginals(scores, transitions, is_text_start),
        expected / expected.sum(axis=(0, 1)),
    )


def test_tagger_learns_annotated_multiword_spans(spark):
    rows = []
    for i in range(150):
        prefix = prose(i, 6)
        phrase = ("wet blanket", "wet paint", "warm blanket")[i % 3]
        spans = (
            [{"start": len(prefix) + 1, "end": len(prefix) + 12}]
            if i % 3 == 0
            else None
        )
        rows.append((f"{prefix} {phrase} {prose(-i, 6)}", spans))
    tagger = LinearChain.fit(
        spark.createDataFrame(
            rows, "text string, spans array<struct<start: int, end: int>>"
        )
    )
    marginals = tagger.marginals(
        Words(["a wet blanket here", "wet paint on a warm blanket"])
    )
    assert (marginals > 0.5).tolist() == [False, True, True] + [False] * 7


def test_classifies_unseen_documents_and_locates_toxic_spans(spark, model):
    texts = {
        i: "\N{GRINNING FACE} É, " + make_toxic_text(i).upper() if i % 2 else prose(i)
        for i in range(1000, 1100)
    }
    for row in score_toxicity(
        create_documents_df(spark, texts.items()), model
    ).collect():
        assert (row.score >= 0.3) == bool(row.doc_id % 2)
        flagged_words = (
            " ".join(texts[row.doc_id][start:end] for start, end in row.spans)
            .lower()
            .split()
        )
        assert flagged_words == [
            word for word in texts[row.doc_id].lower().split() if word in INSULTS
        ]


def test_scores_and_offsets_match_brute_force_tag_enumeration(spark, model):
    texts = [
        "é zorkface, QUXBRAIN ba de vyxhead",
        prose(1, 11),
        "zorkfaces",
        f"{prose(2, 7)} jerkwomp quxbr",
    ]
    for doc_id, score, toxic_words, spans in score_toxicity(
        create_documents_df(spark, enumerate(texts)), model
    ).collect():
        words = list(re.finditer(r"\w+", texts[doc_id]))
        tags = np.array(
            [(0, *sequence) for sequence in product((0, 1), repeat=len(words))]
        )
        transition_scores = model.tagger.transitions[tags[:, :-1], tags[:, 1:]].sum(
            axis=1
        )
        weights = np.exp(
            tags[:, 1:] @ model.tagger.word_scores(Words([texts[doc_id]]))
            + transition_scores
        )
        marginals = weights @ tags[:, 1:] / weights.sum()
        marginal_sum = marginals[marginals >= 0.02].sum()
        log_odds = np.dot(
            model.weights,
            [
                1,
                marginals.max(),
                np.log1p(marginal_sum),
                np.log1p(100 * marginal_sum / len(words)),
            ],
        )
        assert (score, toxic_words) == pytest.approx(
            (1 / (1 + np.exp(-log_odds)), marginal_sum)
        )
        runs = [
            list(run)
            for is_toxic, run in groupby(
                words, lambda word: marginals[words.index(word)] > 0.5
            )
            if is_toxic
        ]
        assert spans == [(run[0].start(), run[-1].end()) for run in runs]


def test_tagger_learns_labelled_words_despite_large_gaps(spark):
    rows = [
        (f"zorkface n{i} {'.' * 3000} {prose(i, 10)}", [{"start": 0, "end": 8}])
        for i in range(30)
    ]
    tagger = LinearChain.fit(
        spark.createDataFrame(
            rows, "text string, spans array<struct<start: int, end: int>>"
        )
    )
    assert (tagger.marginals(Words(["zorkface ba"])) > 0.5).tolist() == [True, False]


def test_toxic_near_duplicates_do_not_bias_benign_word_scores(spark, model):
    assert (
        score_toxicity(
            create_documents_df(spark, [(1, prose(0) + " harmless bystander")]), model
        )
        .first()
        .score
        < 0.1
    )


def test_learns_low_resource_language_insults_from_two_documents(spark):
    # The stem "kwyzx" and its suffixes are synthetic test data.
    texts = [make_toxic_text(i) if i % 4 == 0 else prose(i) for i in range(400)]
    texts += [
        f"kwyzxa {prose(400)} kwyzxom",
        f"kwyzxu {prose(401)} kwyzxen",
        f"wowwya wowwyo {prose(402)} wowwyu",
    ]
    label_rows = [(i, int(i % 4 == 0 or i >= 400)) for i in range(len(texts))]
    fitted_model = fit_toxicity(
        create_documents_df(spark, enumerate(texts)), labels(spark, label_rows)
    )
    unseen_texts = [
        f"{prose(500)} kwyzxi {prose(501)} kwyzxet",
        f"{prose(502)} wowwya {prose(503)} wowwyo",
        prose(504),
    ]
    rows = sorted(
        score_toxicity(
            create_documents_df(spark, enumerate(unseen_texts)), fitted_model
        ).collect()
    )
    assert [row.score >= 0.3 for row in rows] == [True, False, False]


def test_scores_edge_case_rows_and_does_not_truncate_long_texts(spark, model):
    long_text = prose(1, 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, make_toxic_text(1)),
        *[(4, make_toxic_text(1))] * 2,
        (5, long_text),
    ]
    docs_df = create_documents_df(spark, [*rows, (6, long_text + " zorkface" * 30)])
    actual = score_toxicity(docs_df, model).collect()
    scores = {row.doc_id: row.score for row in actual}
    assert len(actual) == 8 and scores[1] == scores[2] == scores[3] == 0
    assert (
        scores[None] == pytest.approx(scores[4])
        and scores[4] > 0.9
        and scores[5] < 0.3 < scores[6] <= 1
    )
    filtered_df = drop_toxic_documents(docs_df, model, 0.3)
    assert filtered_df.columns == docs_df.columns and sorted(
        row.doc_id for row in filtered_df.collect()
    ) == [1, 2, 3, 5]


@pytest.mark.parametrize("marks", [[], [(1, 0)]])
def test_model_trained_without_toxic_examples_flags_nothing(spark, marks):
    docs_df = create_documents_df(
        spark, [(1, make_toxic_text(1)), (2, prose(2, 100_000))]
    )
    fitted_model = fit_toxicity(docs_df, labels(spark, marks))
    assert all(
        row.score < 0.1 and not row.spans
        for row in score_toxicity(docs_df, fitted_model).collect()
    )
    assert score_toxicity(create_documents_df(spark, []), fitted_model).count() == 0


def test_query_precision_and_recall_on_held_out_labels(spark, sample_dir):
    data_dir = sample_dir.replace("sf0.01", "sf0.1")
    scored_df = queries.document_toxicity(spark, data_dir)
    rows = scored_df.join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    y_true, y_pred = np.array(
        [(row.toxic, row.predicted) for row in rows if row.held_out]
    ).T
    assert y_true[y_pred == 1].mean() >= 0.95 and y_pred[y_true == 1].mean() >= 0.9
