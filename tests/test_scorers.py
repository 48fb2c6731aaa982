"""Test sentiment scorers on synthetic headlines."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tickertone.functions.numeric import softmax
from tickertone.models.distillation import learn_token_weights
from tickertone.models.lexicon import UNLIMITED_TOKENS, LexiconScorer
from tickertone.models.transformer import BatchScorer
from tickertone.operators.sentiment import with_sentiment
from tickertone.schemas import TONES
from tickertone.sources.tables import create_local_dataframe


def texts(spark, *headlines):
    return create_local_dataframe(
        spark, [(headline,) for headline in headlines], {"headline": "string"}
    ).coalesce(1)


@pytest.mark.parametrize("shift", [0, 900, -900])
def test_softmax_is_shift_invariant(spark, shift):
    logits = {tone: F.lit(value + shift) for tone, value in zip(TONES, (2.0, 0.0, 1.0))}
    actual = spark.range(1).select(*softmax(logits).values()).first()
    assert tuple(actual) == pytest.approx((0.665241, 0.090031, 0.244728), abs=1e-6)


def test_scorer_truncates_to_512_tokens_by_default(spark, odd, scorer):
    long_text = texts(spark, "GAIN, " * 600)
    assert scorer.with_logits(long_text, "headline").first()[1:] == (
        1024,
        -512,
        1,
        512,
        True,
    )
    unlimited_scorer = LexiconScorer(odd("token_weights"), UNLIMITED_TOKENS)
    assert unlimited_scorer.with_logits(long_text, "headline").first()[1:] == (
        1200,
        -600,
        1,
        600,
        False,
    )


def test_all_null_batch_is_scored_as_empty_text(spark, scorer):
    actual = with_sentiment(texts(spark, None, None), scorer).select(*TONES).collect()
    np.testing.assert_allclose(actual, [(0.212, 0.212, 0.576)] * 2, atol=1e-3)


@pytest.mark.parametrize("max_tokens", [512, UNLIMITED_TOKENS])
def test_large_vocabulary_join_fallback_matches_udf_scores(odd, max_tokens):
    udf_scorer, join_scorer = (
        LexiconScorer(odd("token_weights"), max_tokens, shipped_tokens=limit)
        for limit in (8, 7)
    )
    feed = odd("headline_feed")
    assert_same_rows(
        join_scorer.with_logits(feed, "headline"),
        udf_scorer.with_logits(feed, "headline"),
        tolerance=0,
    )


def test_scorer_registers_as_sql_function(spark, odd, scorer):
    scorer.register("tone")
    actual = spark.sql(
        "SELECT doc_id, s.* FROM (SELECT doc_id, tone(text) AS s FROM {docs})",
        docs=odd("documents"),
    )
    assert_same_rows(
        actual, with_sentiment(odd("documents"), scorer, "text").drop("text")
    )


def test_batch_scorer_deduplicates_and_batches_texts_by_length(spark):
    def load_classifier():
        return lambda batch: np.array(
            [[len(text), len(batch), max(map(len, batch))] for text in batch]
        )

    df = texts(spark, None, *["x" * (37 * i % 70) for i in range(140)])
    actual = BatchScorer(load_classifier).with_logits(df, "headline").collect()
    assert len(actual) == 141
    assert all(row.pos_logit == len(row.headline or "") for row in actual)
    assert {(row.neg_logit, row.neu_logit) for row in actual} == {
        (32, 31),
        (32, 63),
        (6, 69),
    }


def test_learned_weights_are_centered_smoothed_log_likelihoods(spark, tmp_path):
    rows = [
        ("Up up firm", "pos"),
        ("up FIRM", "pos"),
        ("down firm", "neg"),
        ("down rare", "neg"),
        (None, "neu"),
    ]
    examples = create_local_dataframe(spark, rows, {"text": "string", "tone": "string"})
    actual = sorted(
        learn_token_weights(
            examples, "text", "tone", str(tmp_path), min_texts=2
        ).collect()
    )
    counts = np.array([[0, 2, 0], [2, 1, 0], [2, 0, 0]]) + 1
    log_likelihoods = np.log(counts / counts.sum(axis=0))
    assert [row.token for row in actual] == ["down", "firm", "up"]
    np.testing.assert_allclose(
        [row[1:] for row in actual],
        log_likelihoods - log_likelihoods.mean(axis=1, keepdims=True),
    )
    assert learn_token_weights(examples, "text", "tone", str(tmp_path)).count() == 4
