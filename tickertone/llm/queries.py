"""Queries that run each corpus operator with production settings over the full tables in a data directory."""

import hashlib
import os
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.llm import sharding
from tickertone.llm.batches import to_utf8_bytes, sizes_to_offsets
from tickertone.llm.bpe import BytePairCodec
from tickertone.llm.clustering import cluster_vectors
from tickertone.llm.decontamination import find_benchmark_matches
from tickertone.llm.embedding_dedup import group_similar_embeddings
from tickertone.llm.html_extraction import extract_main_texts
from tickertone.llm.license_scan import scan_licenses
from tickertone.llm.neighbours import NeighbourIndex
from tickertone.llm.periodic_runs import find_periodic_runs, most_repeated_run
from tickertone.llm.pii import fit_on_synthetic_examples, detect_pii_spans
from tickertone.llm.pii_patterns import PATTERN_KINDS
from tickertone.llm.simhash import group_by_simhash
from tickertone.llm.tables import read_corpus_table
from tickertone.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tickertone.llm.url_filter import ALLOW, BLOCK, RULES_SCHEMA, apply_url_rules
from tickertone.llm.urls import infer_canonical_links, extract_declared_links
from tickertone.sources.files import exists
from tickertone.sources.tables import table_path
from tickertone.sources.workspace import new_staging_path

URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
MIN_COSINE = 0.93
TOXICITY_THRESHOLD = 0.3
BENCHMARK_ERROR_RATE = 0.2
SHARDS = 16
TOKENIZER_FILE = "word_bpe_49k.json"
QUERY_EVERY, NEIGHBOURS = 20, 20
CLUSTERS, DIMENSION = 40, 64


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page, following declared and inferred links, plus the ``redirects`` table if it exists."""
    pages = read_corpus_table(spark, data_dir, "pages")
    links = extract_declared_links(pages).union(infer_canonical_links(pages))
    if exists(spark, table_path(data_dir, "redirects")):
        links = links.union(
            read_corpus_table(spark, data_dir, "redirects").select("source", "target")
        )
    rules = F.array(*[F.struct(*map(F.lit, rule)) for rule in URL_RULES])
    return apply_url_rules(
        pages, spark.range(1).select(F.inline(rules)).toDF(*RULES_SCHEMA), links
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id in its near-duplicate group."""
    groups = group_by_simhash(
        read_corpus_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count, its group, and whether deduplication keeps it."""
    return group_similar_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), MIN_COSINE
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans. A quarter of the labels are held out for evaluation."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_toxicity(docs, fit_toxicity_model(spark, data_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "toxic_words",
        _listed(F.col("spans"), "start", "end").alias("spans"),
    )


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model on the labelled documents, excluding the holdout set."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return fit_toxicity(docs, labels.filter(~_is_held_out()))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, listing each match as ``item:distance:start:end:item_words``."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_matches(docs, benchmark, BENCHMARK_ERROR_RATE).select(
        "doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.size("matches").cast("long").alias("n_matches"),
        _listed(
            F.col("matches"), "item_id", "distance", "start", "end", "item_words"
        ).alias("matches"),
    )


def shuffled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as shuffled shards to the shared staging directory and return a manifest of their rows."""
    docs = read_corpus_table(spark, data_dir, "documents")
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return sharding.write_shards(
        docs, new_staging_path(spark, "shards"), SHARDS
    ).select(
        "doc_id",
        (F.octet_length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit(sharding.SHUFFLE_MODE).alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest of the pattern matches."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pattern_matches = F.filter("spans", lambda span: span.by_pattern)

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_matches, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return detect_pii_spans(docs, fit_on_synthetic_examples(docs)).select(
        "doc_id",
        *map(count_matches, PATTERN_KINDS),
        F.sha2(_listed(pattern_matches, "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _listed(F.col("spans"), "kind", "start", "end").alias("spans"),
        "settled",
    )


def article_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    texts = extract_main_texts(read_corpus_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's named licences, all its licence labels, and its highest licence text coverage."""

    def format_distinct_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return scan_licenses(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("long").alias("n_base"),
        F.array_min("mentions.word").alias("first_word"),
        F.array_max("mentions.word").alias("last_word"),
        format_distinct_labels(F.col("mentions.label")).alias("base_labels"),
        format_distinct_labels(F.concat("mentions.label", "spans.label")).alias(
            "labels"
        ),
        F.coalesce(F.array_max("spans.coverage"), F.lit(0.0)).alias("score"),
        _listed(F.col("spans"), "label", "start", "end").alias("spans"),
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of the token ids and the decoded text."""
    return tokenize_documents(
        read_corpus_table(spark, data_dir, "documents"), keep_ids=False
    )


def tokenize_documents(
    docs: DataFrame, keep_ids: bool, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, digests of the ids and decoded text, and ``token_ids`` if ``keep_ids`` is set.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    codec = BytePairCodec(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    schema = (
        "n_tokens bigint, ids_sha256 string, decoded_sha256 string"
        + ", token_ids array<int>" * keep_ids
    )

    # Spark runs this in the same Python worker as the round-trip UDF, so the decoded text is never sent to the JVM.
    @F.arrow_udf(schema)
    def compute_digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            ids, decoded = batch.flatten()
            counts, flat_ids = ids.value_lengths().cast(
                pa.int64()
            ), ids.flatten().to_numpy().astype("<u4")
            id_bytes = (
                flat_ids[start:end]
                for start, end in pairwise(sizes_to_offsets(counts.to_numpy()))
            )
            hashes = {
                "ids_sha256": _sha256(id_bytes),
                "decoded_sha256": _sha256(to_utf8_bytes(decoded)),
            }
            columns = {"n_tokens": counts, **hashes} | (
                {"token_ids": ids} if keep_ids else {}
            )
            yield pa.record_batch(columns).to_struct_array()

    return docs.select(
        "doc_id", compute_digests(codec.round_trip(F.col("text"))).alias("tokens")
    ).select("doc_id", "tokens.*")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each embedding whose id is divisible by 20, find the 20 nearest other embeddings by inner product."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return NeighbourIndex(vectors).search(
        vectors.filter(F.col("vec_id") % QUERY_EVERY == 0), NEIGHBOURS
    )


def document_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``compute_run_digests`` to the documents table."""
    return compute_run_digests(read_corpus_table(spark, data_dir, "documents"))


def compute_run_digests(docs: DataFrame) -> DataFrame:
    """Return each row's periodic run count, its most repeated run, and digests of all runs and the collapsed text."""
    lines = F.transform(
        "runs",
        lambda run: F.format_string(
            "%s,%s,%s\n", run["start"], run["length"], run["period"]
        ),
    )
    return (
        find_periodic_runs(docs)
        .withColumn("best", most_repeated_run(F.col("runs")))
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            "best.*",
            F.expr("1000 * best.length DIV best.period").alias("exponent_milli"),
            F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
            F.sha2("collapsed", 256).alias("collapsed_sha256"),
            "n_words",
            "n_dropped",
        )
    )


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each embedding to one of 40 clusters, with its squared distance, the inertias and a centroid digest."""
    assignments, clusters = cluster_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), CLUSTERS, DIMENSION
    )
    # There is one row per cluster, so both the unpartitioned window and the broadcast stay small.
    cluster_stats = clusters.select(
        "cluster",
        F.col("inertia").alias("cluster_inertia"),
        F.expr("sum(inertia) OVER ()").alias("inertia"),
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias(
            "centroid_sha256"
        ),
    )
    joined = assignments.join(F.broadcast(cluster_stats), "cluster")
    return joined.select(
        "vec_id",
        "cluster",
        "distance",
        "cluster_inertia",
        "inertia",
        "centroid_sha256",
        "compared",
    )


def _sha256(buffers) -> pa.Array:
    return pa.array(
        [hashlib.sha256(buffer).hexdigest() for buffer in buffers], pa.string()
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def _listed(structs: Column, *fields: str) -> Column:
    """Format an array of structs as a string, separating fields with colons and entries with commas."""
    entries = F.transform(
        structs,
        lambda entry: F.concat_ws(
            ":", *[entry[name].cast("string") for name in fields]
        ),
    )
    return F.array_join(entries, ",")
