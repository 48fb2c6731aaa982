import os

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import create_documents_df, prose
from tickertone.llm import queries
from tickertone.sources.tables import create_local_dataframe

BENCHMARK_ITEM = "Which of these seven rivers flows north through the old salt desert?"


def write_corpus(spark, corpus_dir, rows, toxic_ids):
    labels = [(doc_id, int(doc_id in toxic_ids)) for doc_id, _ in rows]
    create_documents_df(spark, rows).withColumn(
        "n_chars", F.length("text")
    ).write.parquet(f"{corpus_dir}/documents.parquet")
    create_local_dataframe(
        spark, labels, {"doc_id": "bigint", "toxic": "int"}
    ).write.parquet(f"{corpus_dir}/labels.parquet")
    benchmark_df = create_local_dataframe(
        spark, [(1, BENCHMARK_ITEM)], {"item_id": "bigint", "text": "string"}
    )
    benchmark_df.write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_pipeline_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    # The toxic terms and the email address are synthetic.
    clean = {i: prose(i) for i in range(200)} | {
        200: None,
        201: prose(201, 60_000),
        None: prose(202),
    }
    toxic = {
        i: f"zorkface {prose(i)} quxbrain {prose(-i, 5)} zorkface"
        for i in range(300, 330)
    }
    duplicates = [(400, clean[1]), (401, clean[2].upper()), (3, clean[3]), (402, "")]
    contaminated_and_pii = [
        (500, f"{prose(500)} {BENCHMARK_ITEM.replace('seven', 'five')}"),
        (501, f"{prose(501)} ba@mail.example de"),
    ]
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        [*clean.items(), *toxic.items(), *duplicates, *contaminated_and_pii],
        toxic,
    )

    reference = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    expected = clean | {501: f"{prose(501)} [EMAIL] de"}
    rows = (
        corpus_pipeline.run(spark, corpus_dir).select("doc_id", "token_ids").collect()
    )
    assert len(rows) == len(expected)
    assert dict(rows) == {
        doc_id: reference.encode(text or "", add_special_tokens=False).ids
        for doc_id, text in expected.items()
    }


def test_masking_updates_n_chars_only_for_modified_texts(spark):
    docs = create_documents_df(
        spark, [(1, "ba 10.20.30.40"), (2, "de"), (3, None)]
    ).withColumn("n_chars", F.lit(99))
    actual = (
        corpus_pipeline.mask_personal_data(spark, docs, "")
        .select("doc_id", "text", "n_chars")
        .collect()
    )
    assert sorted(actual) == [(1, "ba [IP]", 7), (2, "de", 99), (3, None, 99)]


def test_masking_replaces_every_secret_occurrence_and_preserves_non_integer_n_chars(
    spark,
):
    # The password is a dummy value for this test.
    def make_text(secret, repeats):
        return f" {prose(1, 9)} ".join([f'password = "{secret}"', *[secret] * repeats])

    rows = [
        (repeats, make_text("9f2c41d07be35a68c0d19e44", repeats))
        for repeats in (1, 3, 20, 200)
    ]
    masked_df = corpus_pipeline.mask_personal_data(
        spark, create_documents_df(spark, rows), ""
    ).select("doc_id", "text", "n_chars")
    assert sorted(masked_df.collect()) == [
        (repeats, make_text("[SECRET]", repeats), "extra") for repeats, _ in rows
    ]


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("empty"), [], ())


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input_and_preserves_schema(spark, empty_dir, name, stage):
    docs = spark.read.parquet(f"{empty_dir}/documents.parquet")
    result_df = stage(spark, docs, empty_dir)
    assert result_df.collect() == []
    assert name == corpus_pipeline.STAGES[-1][0] or result_df.dtypes == docs.dtypes
