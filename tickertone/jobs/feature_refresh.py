"""Incremental refresh of the stored feature table from loads of new, late-arriving and corrected rows."""

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.concurrency import run_concurrently
from tickertone.operators.prices import get_news_spans
from tickertone.operators.sentiment import Scorer
from tickertone.operators.series import DAILY
from tickertone.operators.skew import join_skewed
from tickertone.schemas import BAR_VALUES, FEATURE_TABLE, SYMBOL_DAY
from tickertone.sources.stored_tables import VISIBLE_COLUMN, AppendTable, KeyedTable
from tickertone.sources.workspace import staged
from tickertone.streaming.features import FeatureChanges

DELIVERY_SCHEMA = {"bar_id": "bigint", **SYMBOL_DAY, **BAR_VALUES}
NEWS_START_SCHEMA = {"symbol": "string", "news_start": "date", "former_start": "date"}
STORED_FEATURE_SCHEMA = {**FEATURE_TABLE, "first_load": "int"}


class IncrementalFeatureRefresh:
    """Maintains a feature table that matches a full rebuild after every load, and tracks each key's ``first_load``.

    Cost scales with the load rather than the table: news is scored only when it arrives, and indicators are recomputed
    only from the earliest changed bar. A price series starts on its instrument's first news date, so earlier bars are
    deferred. If late-arriving news moves that date back, the bars now in range are processed as new arrivals.
    """

    def __init__(self, spark: SparkSession, base_path: str, scorer: Scorer):
        self.features = KeyedTable(
            spark,
            f"{base_path}/features",
            STORED_FEATURE_SCHEMA,
            DAILY.columns,
            "trade_date",
        )
        self._deliveries = AppendTable(
            spark, f"{base_path}/deliveries", DELIVERY_SCHEMA, "trade_date", ["symbol"]
        )
        self._starts = KeyedTable(
            spark, f"{base_path}/news_starts", NEWS_START_SCHEMA, ["symbol"]
        )
        self._changes = FeatureChanges(spark, base_path, scorer)

    def apply(self, news: DataFrame, bars: DataFrame, load_id: int) -> DataFrame:
        """Apply an incremental load and return the rows written.

        Loads must arrive in ascending order. Replaying a load is idempotent, even after an interrupted run.
        """
        # Skip staging for the initial load, usually by far the largest: with no lookups, it reads each result only once.
        stage_if_needed = nullcontext if self.features.is_new(load_id) else staged
        with stage_if_needed(self._admitted_bars(news, bars, load_id)) as eligible_bars:
            changes = self._changes.apply(news, eligible_bars, load_id)
        # A deleted key retains its first_load in case it is reinserted.
        with stage_if_needed(changes) as updates:
            existing = self.features.lookup(
                updates.select(*DAILY.columns), load_id
            ).select(*DAILY.columns, "first_load")
            first_load = F.coalesce(
                "first_load", F.when(F.col(VISIBLE_COLUMN), load_id)
            )
            upserts = updates.join(existing, DAILY.columns, "left").withColumn(
                "first_load", first_load
            )
            return self.features.write(
                upserts.filter(F.isnotnull("first_load")), load_id
            )

    def _admitted_bars(
        self, news: DataFrame, bars: DataFrame, load_id: int
    ) -> DataFrame:
        """Return the incoming and previously deferred bars dated on or after their instrument's first news date."""
        incoming_bars, updated_starts = run_concurrently(
            news.sparkSession,
            lambda: self._deliveries.write(bars, load_id),
            lambda: self._move_starts(news, load_id),
        )
        starts = self._starts.lookup(incoming_bars.select("symbol"), before=load_id + 1)
        historical_bars = self._deliveries.history_since(
            updated_starts, "news_start", load_id
        )
        was_deferred = F.isnull("former_start") | (
            F.col("trade_date") < F.col("former_start")
        )
        candidates = join_skewed(incoming_bars, starts, ["symbol"]).unionByName(
            historical_bars.filter(was_deferred), allowMissingColumns=True
        )
        return candidates.filter(F.col("trade_date") >= F.col("news_start")).select(
            *DELIVERY_SCHEMA
        )

    def _move_starts(self, news: DataFrame, load_id: int) -> DataFrame:
        """Upsert and return the first news dates that are new or earlier than the stored ones."""
        previous_starts = self._starts.lookup(
            news.select("symbol"), load_id
        ).selectExpr("symbol", "news_start AS former_start")
        candidates = (
            get_news_spans(news)
            .filter(F.isnotnull("news_start"))
            .join(previous_starts, "symbol", "left")
        )
        is_new_or_earlier = F.isnull("former_start") | (
            F.col("news_start") < F.col("former_start")
        )
        return self._starts.write(candidates.filter(is_new_or_earlier), load_id)
