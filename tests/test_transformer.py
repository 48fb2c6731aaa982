"""Tests for ONNX scoring using the real onnxruntime and tokenizers libraries with a synthetic model and texts."""

import json
import os
import random

import numpy as np
import pandas as pd
import pytest

from tests.comparison import assert_same_rows
from tests.onnx_fixture import expected_logits, export_model
from tickertone.cli import main
from tickertone.jobs.sentiment_in_sql import aggregate_sentiment_by_outlet
from tickertone.models import transformer
from tickertone.operators.features import build_feature_table
from tickertone.operators.sentiment import with_sentiment
from tickertone.plans.sentiment import score_headlines_transformer
from tickertone.schemas import LOGITS, TONES
from tickertone.sources.tables import create_local_dataframe

TEXTS = [
    None,
    "",
    "Gain",
    "a loss and a GAIN",
    "loss " * 509 + "gain gain gain",
    *["gain " * n for n in range(40)],
]


@pytest.fixture(scope="module")
def model_dir(tmp_path_factory):
    return export_model(tmp_path_factory.mktemp("model"))


@pytest.fixture(scope="module")
def texts(spark):
    return create_local_dataframe(
        spark, [(text,) for text in TEXTS], {"headline": "string"}
    ).coalesce(1)


def test_special_tokens_segments_padding_and_truncation(spark, model_dir, texts):
    scored_df = transformer.create_onnx_scorer(spark, model_dir).with_logits(
        texts, "headline"
    )
    rows = scored_df.select("headline", *LOGITS).collect()
    np.testing.assert_allclose(
        [row[1:] for row in rows],
        [expected_logits(row.headline) for row in rows],
        atol=1e-5,
    )


def test_logits_map_to_columns_by_label_order(spark, model_dir, texts):
    row = (
        transformer.create_onnx_scorer(spark, model_dir, ("neu", "pos", "neg"))
        .with_logits(texts, "headline")
        .first()
    )
    assert [row.neu_logit, row.pos_logit, row.neg_logit] == pytest.approx(
        expected_logits(row.headline)
    )
    with pytest.raises(ValueError, match="in some order"):
        transformer.create_onnx_scorer(spark, model_dir, ("pos", "pos", "neg"))


def test_sql_udf_matches_dataframe_api(spark, model_dir, texts):
    scorer = transformer.create_onnx_scorer(spark, model_dir, batch_size=5)
    scorer.register("model_tone")
    result_df = spark.sql(
        "SELECT headline, s.* FROM (SELECT *, model_tone(headline) AS s FROM {texts})",
        texts=texts,
    )
    assert_same_rows(result_df, with_sentiment(texts, scorer))


def test_scores_every_headline_in_wide_news_table(spark, odd, odd_dir, model_dir):
    scored_pdf = score_headlines_transformer(spark, odd_dir, model_dir).toPandas()
    exp_logits = np.exp([expected_logits(text) for text in scored_pdf.headline])
    assert len(scored_pdf) == 25 * odd("news_days").count()
    np.testing.assert_allclose(
        scored_pdf[list(TONES)],
        exp_logits / exp_logits.sum(axis=1, keepdims=True),
        atol=1e-5,
    )


def test_cli_accepts_label_order_batch_size_and_in_order_options(
    spark, odd, odd_dir, model_dir, tmp_path
):
    paths = [
        f"--news={odd_dir}/news_days.parquet",
        f"--prices={odd_dir}/price_bars.parquet",
    ]
    options = [
        f"--onnx-model={model_dir}",
        "--label-order",
        "neg",
        "neu",
        "pos",
        "--batch-size=7",
        "--in-order",
    ]
    main(["features", *paths, f"--features={tmp_path}/features", *options])
    actual = pd.concat(map(pd.read_csv, sorted(tmp_path.glob("features/*.csv"))))
    scorer = transformer.create_onnx_scorer(spark, model_dir, ("neg", "neu", "pos"))
    expected = (
        build_feature_table(odd("news_days"), odd("price_bars"), scorer)
        .orderBy("symbol", "trade_date")
        .toPandas()
    )
    np.testing.assert_allclose(actual.pos_avg, expected.pos_avg, atol=1e-6)


def test_oversized_model_is_not_broadcast(spark, model_dir, monkeypatch):
    monkeypatch.setattr(transformer, "LARGEST_MODEL_BYTES", 10)
    with pytest.raises(ValueError, match="too many to broadcast"):
        transformer.create_onnx_scorer(spark, model_dir)


def test_model_is_loaded_once_per_worker_across_tasks_and_jobs(spark):
    def load_model():
        load_id = random.SystemRandom().random()
        return lambda batch: [[os.getpid(), load_id, 0]] * len(batch)

    scorer = transformer.BatchScorer(load_model)
    num_tasks = 8 * spark.sparkContext.defaultParallelism
    df = spark.range(num_tasks, numPartitions=num_tasks).selectExpr(
        "string(id) AS headline"
    )
    loads = [
        row
        for _ in range(3)
        for row in scorer.with_logits(df, "headline").select(*LOGITS[:2]).collect()
    ]
    assert len(loads) == 3 * num_tasks > 2 * len(set(loads)) and len(set(loads)) == len(
        {pid for pid, _ in loads}
    )


@pytest.mark.parametrize(
    "logits", [[0.0, 1.0, 2.0], [[0.0, 1.0]], [[0.0, 1.0, np.nan]]]
)
def test_scoring_requires_three_finite_logits_per_text(texts, logits):
    with pytest.raises(Exception, match="three finite logits"):
        transformer.BatchScorer(lambda: lambda batch: logits, batch_size=1).with_logits(
            texts, "headline"
        ).collect()


def test_device_defaults_to_gpu_and_can_be_overridden(spark, model_dir, texts):
    cpu = "CPUExecutionProvider"
    cuda = "CUDAExecutionProvider"
    get_providers = transformer.execution_providers
    assert (
        get_providers(None, [cpu], [])
        == get_providers("cpu", [cuda, cpu], ["1"])
        == [(cpu, {})]
    )
    gpu_providers = [(cuda, {"device_id": 2}), (cpu, {})]
    assert (
        get_providers(None, [cuda, cpu], ["2"])
        == get_providers("cuda:2", [cuda, cpu], ["0"])
        == gpu_providers
    )
    assert get_providers("OtherProvider", ["OtherProvider", cpu], []) == [
        ("OtherProvider", {}),
        (cpu, {}),
    ]

    assert (
        with_sentiment(
            texts, transformer.create_onnx_scorer(spark, model_dir, device="cpu")
        )
        .where("pos > 0")
        .count()
        > 0
    )
    with pytest.raises(Exception, match="the device abacus is not among"):
        with_sentiment(
            texts, transformer.create_onnx_scorer(spark, model_dir, device="abacus")
        ).collect()


def test_scores_are_independent_of_label_order_and_batch_size_and_udf_runs_once(
    spark, odd_dir, scorer
):
    feed = spark.read.parquet(f"{odd_dir}/headline_feed.parquet")
    label_order = ("neg", "neu", "pos")
    classifier = scorer.classifier(label_order)
    sentiment_df = aggregate_sentiment_by_outlet(
        feed, transformer.BatchScorer(lambda: classifier, 3, label_order)
    )
    assert (
        sentiment_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("sentiment(")
        == 1
    )
    assert_same_rows(sentiment_df, aggregate_sentiment_by_outlet(feed, scorer))


def test_cli_registers_model_as_sql_udf(spark, model_dir, tmp_path):
    (tmp_path / "notes.csv").write_text("note\na loss and a GAIN\n")
    query = "SELECT log(tone.neu / tone.pos) AS margin FROM (SELECT sentiment(note) AS tone FROM notes)"
    options = [
        f"--onnx-model={model_dir}",
        "--device=cpu",
        "--label-order",
        "neu",
        "pos",
        "neg",
        "--batch-size=2",
    ]
    main(
        [
            "sql",
            query,
            "--table",
            "notes",
            f"{tmp_path}/notes.csv",
            f"--output={tmp_path}/out",
            *options,
        ]
    )
    neu_logit, pos_logit, _ = expected_logits("a loss and a GAIN")
    assert list(pd.read_csv(next(tmp_path.glob("out/*.csv"))).margin) == pytest.approx(
        [neu_logit - pos_logit], abs=1e-5
    )


@pytest.mark.parametrize("installed", [False, True])
def test_label_order_comes_from_model_config_unless_overridden(
    spark, tmp_path, monkeypatch, texts, installed
):
    (tmp_path / "config.json").write_text(
        json.dumps({"id2label": {"2": "Negative", "0": "Neutral", "1": "Positive"}})
    )
    if installed:
        monkeypatch.setattr(transformer, "LARGEST_MODEL_BYTES", 0)
    for label_order, indices in ((None, [1, 2, 0]), (("neg", "pos", "neu"), [1, 0, 2])):
        scorer = transformer.create_onnx_scorer(
            spark, export_model(tmp_path), label_order, installed=installed
        )
        for text, *logits in scorer.with_logits(texts, "headline").collect():
            assert logits == pytest.approx(expected_logits(text)[indices])


def test_parse_label_order_defaults_if_unnamed_and_rejects_unsupported_labels():
    def make_config(*labels):
        return json.dumps({"id2label": dict(enumerate(labels))}).encode()

    for unlabeled_config in (None, b"{}", make_config("LABEL_0", "LABEL_1", "LABEL_2")):
        assert transformer.parse_label_order(unlabeled_config) == ("pos", "neg", "neu")
    for labels in (("bearish", "bullish", "neutral"), ("negative", "positive")):
        with pytest.raises(ValueError, match="not the three tones"):
            transformer.parse_label_order(make_config(*labels))


def test_retries_with_smaller_batches_on_out_of_memory(texts):
    def score_with_limit(memory_limit, error):
        def classify(batch):
            if len(batch) * max(map(len, batch)) > memory_limit:
                raise error
            return [[len(text), len(batch), 0] for text in batch]

        return (
            transformer.BatchScorer(lambda: classify)
            .with_logits(texts, "headline")
            .collect()
        )

    for error in (MemoryError(), RuntimeError("CUDA out of memory")):
        rows = score_with_limit(5000, error)
        assert [row[1] for row in rows] == [len(text or "") for text in TEXTS]
        assert {1, 32} <= {row[2] for row in rows}
    for memory_limit, error in (
        (100, MemoryError("one text is too much")),
        (5000, RuntimeError("another fault")),
    ):
        with pytest.raises(Exception, match=str(error)):
            score_with_limit(memory_limit, error)
