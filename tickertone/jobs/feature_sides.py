"""Separate storage for the price and sentiment sides of the feature join, for comparing sentiment models."""

from pyspark.sql import DataFrame, SparkSession

from tickertone.operators.features import (
    join_co_partitioned,
    prepare_price_features,
    prepare_sentiment_features,
)
from tickertone.operators.prices import get_latest_bars
from tickertone.operators.sentiment import Scorer, sentiment_by_day
from tickertone.operators.series import DAILY
from tickertone.schemas import FEATURE_TABLE
from tickertone.sources.buckets import read_bucketed, write_bucketed


class BucketedFeatureStore:
    """Stores price features and any number of named daily sentiment tables with identical bucketing.

    Each table is computed and shuffled once, on write, so building a feature table takes only a bucketed join.
    Bucketing by both symbol and date spreads a hot symbol across all buckets. Choose the bucket count so that each
    bucket is about one task's worth of input; it defaults to the session's number of shuffle partitions.
    """

    def __init__(self, spark: SparkSession, base_path: str, buckets: int | None = None):
        self._spark, self._folder = spark, base_path
        self._buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def store_prices(self, raw_bars: DataFrame, news: DataFrame) -> None:
        """Overwrite the price table with the complete indicators for bars in each instrument's news date range."""
        self._store(prepare_price_features(get_latest_bars(raw_bars), news), "prices")

    def store_sentiment(
        self, name: str, news: DataFrame, scorer: Scorer, drop_empty: bool = False
    ) -> None:
        """Create or overwrite the named sentiment table."""
        self._store(
            prepare_sentiment_features(sentiment_by_day(news, scorer, drop_empty)),
            f"sentiment/{name}",
        )

    def features(self, name: str) -> DataFrame:
        """Join the named sentiment table to the prices. Duplicate (symbol, date) keys in either fail at execution time."""
        tables = [
            read_bucketed(self._spark, f"{self._folder}/{table_name}")
            for table_name in (f"sentiment/{name}", "prices")
        ]
        return join_co_partitioned(*tables, DAILY.columns).select(*FEATURE_TABLE)

    def _store(self, df: DataFrame, table_name: str) -> None:
        write_bucketed(df, f"{self._folder}/{table_name}", DAILY.columns, self._buckets)
