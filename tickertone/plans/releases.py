"""Queries that publish predictions as atomic releases."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.functions.dates import utc_midnight
from tickertone.jobs.publishing import (
    PREDICTIONS,
    publish_predictions,
    build_release_report,
)
from tickertone.jobs.release_audit import publish_audited
from tickertone.jobs.update_run import SIGNAL_CHANGES, UpdatePaths, apply_deliveries
from tickertone.plans.inputs import read_current_predictions, load_lexicon
from tickertone.sources.releases import ReleaseStore
from tickertone.sources.tables import read_table, table_path
from tickertone.sources.workspace import new_staging_path


def apply_deliveries_and_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest incoming news files and vendor responses, publish new predictions, and report signal changes."""
    table_names = (
        "news_days",
        "price_bars",
        "news_files",
        "price_downloads",
        "saved_trees",
    )
    paths = UpdatePaths(*(table_path(data_dir, name) for name in table_names))
    return apply_deliveries(
        spark, paths, load_lexicon(spark, data_dir), new_staging_path(spark, "update")
    )[SIGNAL_CHANGES]


def publish_prediction_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish October, December and latest snapshots, roll back to the second, and return the release report.

    The first attempt at the third release is abandoned after one table. This partial write affects no release.
    """
    predictions = read_table(spark, data_dir, "prediction_rows")
    store = ReleaseStore(spark, new_staging_path(spark, "store"))
    for cutoff_date in (date(2023, 10, 1), date(2023, 12, 1)):
        publish_predictions(
            predictions.filter(F.col("received_at") < utc_midnight(cutoff_date)), store
        )
    store.draft().write(PREDICTIONS, read_current_predictions(spark, data_dir))
    publish_predictions(predictions, store)
    store.roll_back(2)
    return build_release_report(store)


def audit_prediction_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest predictions with the December release per series, and report whether they were published."""
    predictions = read_table(spark, data_dir, "prediction_rows")
    store = ReleaseStore(spark, new_staging_path(spark, "store"))
    publish_predictions(
        predictions.filter(F.col("received_at") < utc_midnight(date(2023, 12, 1))),
        store,
    )
    audit = publish_audited(predictions, store)
    return audit.changes.withColumn("is_published", F.lit(audit.number is not None))
