"""Turn raw documents into training tokens: toxicity filtering, deduplication, decontamination, PII masking and BPE.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory with the labelled documents and the
benchmark, and processes the full output of the previous stage. All stages but the last preserve their input columns,
including extra ones. Empty input produces empty output, and texts are never truncated.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.llm import queries
from tickertone.llm.decontamination import remove_contaminated_docs
from tickertone.llm.pii import fit_on_synthetic_examples, mask_pii
from tickertone.llm.simhash import without_near_duplicates
from tickertone.llm.tables import read_corpus_table
from tickertone.llm.toxicity import drop_toxic_documents
from tickertone.session import session_builder
from tickertone.sources.tables import write_table
from tickertone.sources.workspace import RollingCheckpoint, materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.3 or more.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_toxic_documents(
        docs, queries.fit_toxicity_model(spark, sf_dir), queries.TOXICITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the row with the smallest id in each group.

    Exactly one row per group is kept, even with duplicate rows, duplicate ids or null ids. Null texts and texts with
    no words form a single group.
    """
    return without_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped. A benchmark with an item of one
    to four words is rejected, since such short items also occur in ordinary documents.
    """
    return remove_contaminated_docs(
        docs,
        read_corpus_table(spark, sf_dir, "benchmark"),
        queries.BENCHMARK_ERROR_RATE,
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a placeholder for its type. All rows are kept, and null texts stay null.

    If ``n_chars`` is an int or bigint column, it is recomputed for modified texts. Otherwise it is left unchanged.
    """
    masked_text = mask_pii(F.col("text"), fit_on_synthetic_examples(docs))
    updates = {"text": masked_text}
    if dict(docs.dtypes).get("n_chars") in ("int", "bigint"):
        updates["n_chars"] = F.when(
            masked_text != F.col("text"), F.length(masked_text)
        ).otherwise(F.col("n_chars"))
    return docs.withColumns(updates)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, the token count, and digests of the token ids and decoded text for each row.

    Null and empty texts produce no tokens.
    """
    return queries.tokenize_documents(docs, keep_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("pii", mask_personal_data),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, last_stage) = STAGES
    with RollingCheckpoint() as checkpoint:
        for _, stage in cleaning_stages:
            docs = checkpoint.pass_on(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir), "corpus-tokens")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="folder to write the tokens to, as Parquet")
    args = parser.parse_args()
    write_table(
        run(session_builder("corpus pipeline").getOrCreate(), args.tables), args.output
    )
