"""Queries that build the feature table and audit its inputs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.concurrency import run_concurrently
from tickertone.functions.dates import utc_midnight
from tickertone.jobs.feature_refresh import IncrementalFeatureRefresh
from tickertone.jobs.feature_sides import BucketedFeatureStore
from tickertone.jobs.features import (
    build_features,
    build_features_as_known,
    export_sorted_features,
)
from tickertone.jobs.inputs import read_features
from tickertone.operators import audits
from tickertone.operators.features import build_market_feature_table
from tickertone.plans.inputs import export_csv, load_lexicon, read_wide_news
from tickertone.schemas import FEATURE_ROWS
from tickertone.sources.tables import read_table, table_path, write_table
from tickertone.sources.workspace import new_staging_path

MARKET_INDEX = "^QZMX"


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table of daily sentiment, prices and indicators used for training and scoring."""
    news_path = table_path(data_dir, "news_days")
    price_path = table_path(data_dir, "price_bars")
    return build_features(
        spark,
        news_path,
        price_path,
        load_lexicon(spark, data_dir),
        new_staging_path(spark, "features"),
    )


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a point-in-time training table, using only data available by the end of each day to avoid look-ahead bias."""
    input_paths = table_path(data_dir, "news_days"), table_path(data_dir, "price_bars")
    return build_features_as_known(
        spark,
        *input_paths,
        load_lexicon(spark, data_dir),
        new_staging_path(spark, "features-as-known")
    )


def bucketed_feature_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features with and without empty slots, joining each variant to the same bucketed prices without a shuffle."""
    (news, bars), scorer = _read_raw_inputs(spark, data_dir), load_lexicon(
        spark, data_dir
    )
    store = BucketedFeatureStore(spark, new_staging_path(spark, "feature-sides"))
    run_concurrently(
        spark,
        lambda: store.store_prices(bars, news),
        lambda: store.store_sentiment(
            "all_slots", read_wide_news(spark, data_dir), scorer
        ),
        lambda: store.store_sentiment(
            "filled_slots", read_wide_news(spark, data_dir), scorer, drop_empty=True
        ),
    )
    variants = [
        store.features(name).select(F.lit(name).alias("slots"), "*")
        for name in ("all_slots", "filled_slots")
    ]
    return variants[0].union(variants[1])


def market_news_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write labelled features for every instrument with price data, using news about the market index."""
    features = build_market_feature_table(
        *_read_raw_inputs(spark, data_dir), load_lexicon(spark, data_dir), MARKET_INDEX
    )
    return write_table(features, new_staging_path(spark, "market-features"))


def refresh_features_incrementally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a feature table in three incremental batches, split by ``received_at`` at 2023-10-01 and 2023-12-01."""
    news, bars = _read_raw_inputs(spark, data_dir)
    received_at = F.col("received_at")
    october_start = utc_midnight(date(2023, 10, 1))
    december_start = utc_midnight(date(2023, 12, 1))
    batch_filters = [
        received_at < october_start,
        (received_at >= october_start) & (received_at < december_start),
        received_at >= december_start,
    ]
    refresh = IncrementalFeatureRefresh(
        spark, new_staging_path(spark, "feature-store"), load_lexicon(spark, data_dir)
    )
    for batch_id, batch_filter in enumerate(batch_filters, 1):
        refresh.apply(news.filter(batch_filter), bars.filter(batch_filter), batch_id)
    return refresh.features.read()


def feature_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the feature rows to CSV and read them back as a downstream job would."""
    export_path = export_csv(
        spark, data_dir, "feature_rows", new_staging_path(spark, "feature-export")
    )
    return read_features(spark, export_path, list(FEATURE_ROWS))


def export_features_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the feature rows as globally sorted CSV files and return each row's record and file number."""
    exported_df = export_sorted_features(
        spark,
        table_path(data_dir, "feature_rows"),
        new_staging_path(spark, "ordered-features"),
    )
    return exported_df.select("row_id", "symbol", "trade_date", "record_no", "file_no")


def duplicate_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys that would break a one-to-one join of raw news and prices, and whether their rows differ."""
    return audits.find_duplicate_keys(*_read_raw_inputs(spark, data_dir))


def feature_row_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the news days dropped by the feature build, by instrument and reason."""
    return audits.news_day_attrition(*_read_raw_inputs(spark, data_dir))


def label_alignment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each instrument's labels match the next day's price move or leak the same day's move."""
    return audits.label_alignment(*_read_raw_inputs(spark, data_dir))


def _read_raw_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "news_days"), read_table(
        spark, data_dir, "price_bars"
    )
