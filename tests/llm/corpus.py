"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.sources.tables import create_local_dataframe

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "record row_hash count node component component_id fingerprint identity place leader key bucket rows position"
    " host path rule verdict cohort toxic found score spans families matches findings tokens tile copies n_links"
    " _key source target dimension with.dot n_chars runs best start length period cluster distance point apex code"
    " coded lane floor rank query_id"
).split()


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame of ``doc_id`` and ``text``, with extra columns to test name collisions."""
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, {"doc_id": "bigint", "text": "string"})
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def prose(seed: int, words: int = 80, vocabulary: int = 3000) -> str:
    rng = random.Random(seed)
    return " ".join(
        invented_word(int(vocabulary ** rng.random())) for _ in range(words)
    )


def invented_word(number: int) -> str:
    return "".join(
        "bdfglmnrst"[int(digit)] + "aeiou"[(pos + number) % 5]
        for pos, digit in enumerate(str(number))
    )


def reference_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Return the connected component label of each node in ``range(num_nodes)``, computed by brute force."""
    labels = list(range(num_nodes))
    for source, target in edges:
        low, high = sorted((labels[source], labels[target]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


def collect_row_counts(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))
