"""Schemas and reader for the corpus tables."""

from pyspark.sql import DataFrame, SparkSession

from tickertone.sources.tables import read_parquet, table_path

TABLE_SCHEMAS = {
    "documents": {"doc_id": "bigint", "text": "string"},
    "labels": {"doc_id": "bigint", "toxic": "int"},
    "benchmark": {"item_id": "bigint", "text": "string"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "redirects": {"source": "string", "target": "string"},
    "embeddings": {"vec_id": "bigint"},
}
"""Required columns and their types for each table. Other columns are passed through unchanged."""


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table defined in ``TABLE_SCHEMAS`` from ``<data_dir>/<name>.parquet``."""
    return read_parquet(
        spark,
        table_path(data_dir, name),
        TABLE_SCHEMAS[name],
        list(TABLE_SCHEMAS[name]),
    )
