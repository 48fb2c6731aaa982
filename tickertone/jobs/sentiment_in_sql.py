"""Spark SQL jobs that expose a sentiment model as a function on any text column."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tickertone.models.lexicon import LexiconScorer
from tickertone.models.transformer import BatchScorer
from tickertone.schemas import require_columns
from tickertone.sources.tables import read_files

OUTLET_HEADLINE_SCHEMA = {
    "headline_id": "bigint",
    "outlet": "string",
    "headline": "string",
}

_SENTIMENT_BY_OUTLET_SQL = """
    SELECT outlet, count(*) AS headline_count,
        avg(tone.pos) AS pos_avg, avg(tone.neu) AS neu_avg, avg(tone.neg) AS neg_avg
    FROM (SELECT outlet, sentiment(headline) AS tone FROM (SELECT DISTINCT headline_id, outlet, headline FROM {feed}))
    GROUP BY outlet"""


def query_files(
    spark: SparkSession,
    query: str,
    table_paths: Mapping[str, str],
    scorer: BatchScorer | LexiconScorer,
) -> DataFrame:
    """Register the files as temporary views and run a Spark SQL query against them.

    The query can call ``sentiment(text)``, which returns ``pos``, ``neg`` and ``neu``.
    """
    scorer.register("sentiment")
    for view_name, path in table_paths.items():
        read_files(spark, path, {}, []).createOrReplaceTempView(view_name)
    return spark.sql(query)


def aggregate_sentiment_by_outlet(
    headlines_df: DataFrame, scorer: BatchScorer | LexiconScorer
) -> DataFrame:
    """Return the headline count and mean sentiment per outlet, deduplicating headlines before scoring."""
    require_columns(headlines_df, OUTLET_HEADLINE_SCHEMA, "headline feed")
    scorer.register("sentiment")
    return headlines_df.sparkSession.sql(_SENTIMENT_BY_OUTLET_SQL, feed=headlines_df)
