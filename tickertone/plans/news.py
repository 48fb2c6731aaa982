"""Queries that load, validate and reshape news."""

from pyspark.sql import DataFrame, SparkSession

from tickertone.jobs.ingest import NewsFileIngest
from tickertone.operators.news import (
    estimate_distinct_headlines,
    explode_headlines,
    to_wide_news,
)
from tickertone.operators.news_files import build_file_report
from tickertone.plans.inputs import read_wide_news
from tickertone.sources.tables import read_table, repartition_if_needed, write_table
from tickertone.sources.workspace import new_staging_path


def load_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide daily news to one cleaned headline per input row and slot, including empty slots."""
    return explode_headlines(read_wide_news(spark, data_dir)).select(
        "row_id", "slot", "symbol", "news_date", "label", "headline"
    )


def ingest_news_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest cleaned headlines from incoming CSV files, quarantining invalid files and records."""
    ingest = NewsFileIngest(spark, new_staging_path(spark, "news-files"))
    ingest.run(
        repartition_if_needed(read_table(spark, data_dir, "news_files"), "file_id")
    )
    return ingest.headlines.read()


def validate_news_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each incoming file can be loaded, with its missing columns and invalid record counts."""
    return build_file_report(
        repartition_if_needed(read_table(spark, data_dir, "news_files"), "file_id")
    )


def feed_to_wide_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed in wide format, keeping the top 25 headlines by votes per instrument and day."""
    return write_table(
        to_wide_news(read_table(spark, data_dir, "headline_feed")),
        new_staging_path(spark, "wide-news"),
    )


def approx_distinct_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the distinct headline count per month and overall to estimate scoring cost."""
    return estimate_distinct_headlines(
        explode_headlines(read_wide_news(spark, data_dir), drop_empty=True)
    )
