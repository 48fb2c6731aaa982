"""Input readers and loaders shared by several queries."""

from pyspark.sql import DataFrame, SparkSession

from tickertone.jobs.inputs import read_lexicon
from tickertone.models.lexicon import LexiconScorer
from tickertone.models.store import load_model
from tickertone.models.trees import TreeModel
from tickertone.operators.latest import get_latest_rows
from tickertone.operators.prices import get_latest_bars
from tickertone.operators.series import DAILY_BY_MODEL, INTRADAY
from tickertone.schemas import TABLES
from tickertone.sources.csv_files import write_csv
from tickertone.sources.tables import (
    read_parquet,
    read_table,
    repartition_if_needed,
    table_path,
)


def load_lexicon(spark: SparkSession, data_dir: str) -> LexiconScorer:
    return read_lexicon(spark, table_path(data_dir, "token_weights"))


def load_saved_model(spark: SparkSession, data_dir: str) -> TreeModel:
    return load_model(spark, table_path(data_dir, "saved_trees"))


def read_wide_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the wide-format news table, repartitioning it for text processing if needed."""
    return repartition_if_needed(read_table(spark, data_dir, "news_days"), "row_id")


def read_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_bars(read_table(spark, data_dir, "price_bars"))


def read_intraday_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_bars(read_table(spark, data_dir, "intraday_bars"), INTRADAY)


def read_current_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest archived prediction for each model, instrument and day."""
    return get_latest_rows(
        read_table(spark, data_dir, "prediction_rows"), DAILY_BY_MODEL.columns, "row_id"
    )


def export_csv(
    spark: SparkSession, data_dir: str, table_name: str, output_dir: str
) -> str:
    """Export a table unchanged to CSV and return the path. Column validation is left to the downstream job."""
    path = f"{output_dir}/{table_name}.csv"
    df = read_parquet(
        spark, table_path(data_dir, table_name), TABLES[table_name], ["row_id"]
    )
    write_csv(repartition_if_needed(df, "row_id"), path)
    return path
