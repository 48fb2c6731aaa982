"""Incremental feature updates from batches of news and price bars."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.concurrency import run_concurrently
from tickertone.operators.sentiment import Scorer
from tickertone.operators.series import DAILY, NEWS
from tickertone.sources.stored_tables import VISIBLE_COLUMN, KeyedTable
from tickertone.streaming.prices import LiveIndicators
from tickertone.streaming.sentiment import DailySentiment


class FeatureChanges:
    """Maintains daily sentiment and indicators in ``folder``. A day's news and bars may arrive in either order."""

    def __init__(self, spark: SparkSession, folder: str, scorer: Scorer):
        self._sentiment = DailySentiment(spark, folder, scorer)
        self._indicators = LiveIndicators(spark, folder)

    def apply(self, news: DataFrame, bars: DataFrame, version: int) -> DataFrame:
        """Merge a batch and return the inner join of sentiment and indicators for days where either side changed.

        ``visible`` is false for a day whose bar lacks an indicator, so that an earlier result can be retracted.
        """
        changed_sentiment, changed_bars = run_concurrently(
            self._sentiment.spark,
            lambda: self._sentiment.apply(news, version),
            lambda: self._indicators.apply(bars, version),
        )
        news_keys = changed_sentiment.select(*NEWS.columns)
        bar_keys = changed_bars.select(*DAILY.columns)
        # Changed rows are already available, so each side looks up just the keys that changed only on the other side.
        stored_sentiment, stored_bars = run_concurrently(
            self._sentiment.spark,
            lambda: _read_unchanged_rows(
                self._sentiment.days, bar_keys, news_keys, version
            ),
            lambda: _read_unchanged_rows(
                self._indicators.bars, news_keys, bar_keys, version
            ),
        )
        sentiment = (
            changed_sentiment.unionByName(stored_sentiment)
            .drop(VISIBLE_COLUMN)
            .withColumnRenamed("news_date", "trade_date")
        )
        return changed_bars.unionByName(stored_bars).join(sentiment, DAILY.columns)


def _read_unchanged_rows(
    table: KeyedTable, lookup_keys: DataFrame, changed_keys: DataFrame, version: int
) -> DataFrame:
    """Return the rows stored before ``version`` for keys in ``lookup_keys`` but not in ``changed_keys``."""
    lookup_keys = lookup_keys.toDF(*table.keys)
    # Derive the days to scan from all lookup keys; deriving them from the anti join would run it twice.
    history = table.overlapping(lookup_keys, version)
    return table.resolve(
        history.join(
            lookup_keys.join(changed_keys, table.keys, "anti"), table.keys, "semi"
        )
    )
