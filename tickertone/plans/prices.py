"""Queries that select, merge and validate daily bars."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.functions.dates import utc_midnight
from tickertone.jobs.ingest import flatten_downloads, split_price_bars
from tickertone.jobs.price_archive import PriceArchive
from tickertone.jobs.price_store import PriceStore
from tickertone.operators import prices
from tickertone.plans.inputs import read_daily_bars
from tickertone.schemas import OHLCV
from tickertone.sources.tables import read_table
from tickertone.sources.workspace import new_staging_path


def price_range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each bar from 2023-04-03 (inclusive) to 2023-12-01 (exclusive)."""
    return prices.get_bars_between(
        read_table(spark, data_dir, "price_bars"), date(2023, 4, 3), date(2023, 12, 1)
    )


def prices_for_news_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each bar between its instrument's first and last news dates, inclusive."""
    bars_in_span = prices.filter_to_news_span(
        read_daily_bars(spark, data_dir), read_table(spark, data_dir, "news_days")
    )
    return bars_in_span.select("symbol", "trade_date", "news_start", "news_end", *OHLCV)


def archived_prices_for_news_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``prices_for_news_span`` from a monthly archive loaded in two batches, split at receipt date 2023-12-01."""
    archive = _build_archive_in_two_batches(spark, data_dir)
    news = read_table(spark, data_dir, "news_days")
    bars_in_span = prices.filter_to_news_span(archive.around_news(news), news)
    return bars_in_span.select("symbol", "trade_date", "news_start", "news_end", *OHLCV)


def archived_price_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived bars inserted or updated by data received since 2023-12-01, with their previous values."""
    return _build_archive_in_two_batches(spark, data_dir).changes_since(1)


def price_download_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range (end exclusive) of prices to download to cover each instrument's news."""
    return prices.build_download_requests(read_table(spark, data_dir, "news_days"))


def normalize_price_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten vendor responses into daily bars, quarantining responses that lack a required field."""
    bars = flatten_downloads(
        read_table(spark, data_dir, "price_downloads"),
        new_staging_path(spark, "rejected-downloads"),
    )
    return bars.drop("received_at")


def upsert_price_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a store with the current bars, upsert the vendor bars, and return the merged table."""
    store = PriceStore(spark, new_staging_path(spark, "price-store"))
    store.initialize(read_table(spark, data_dir, "price_bars"))
    store.merge(read_table(spark, data_dir, "price_downloads"))
    return store.bars.read()


def validate_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split incoming bars into clean and quarantine tables, and return one row per quarantined bar and reason."""
    quarantine = split_price_bars(
        read_table(spark, data_dir, "price_bars"),
        new_staging_path(spark, "checked-bars"),
    )
    return quarantine.select(
        "bar_id", F.explode("reasons").alias("reason"), "symbol", "trade_date"
    )


def missing_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price history gaps as date ranges to backfill, since row-based indicators would silently skip them."""
    return prices.find_trading_day_gaps(read_table(spark, data_dir, "price_bars"))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and tail quantiles of daily returns per month, across all instruments."""
    return prices.monthly_return_quantiles(
        read_daily_bars(spark, data_dir), percents=(1, 5, 50, 95, 99)
    )


def _build_archive_in_two_batches(spark: SparkSession, data_dir: str) -> PriceArchive:
    bars = read_table(spark, data_dir, "price_bars")
    is_before_cutoff = F.col("received_at") < utc_midnight(date(2023, 12, 1))
    archive = PriceArchive(spark, new_staging_path(spark, "price-archive"))
    archive.add(bars.filter(is_before_cutoff))
    archive.add(bars.filter(~is_before_cutoff))
    return archive
