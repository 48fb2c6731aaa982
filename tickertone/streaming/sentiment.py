"""Streaming jobs that compute sentiment from wide-format news and individual headlines."""

from contextlib import nullcontext
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.concurrency import run_concurrently
from tickertone.functions.dates import period_number, shift_timestamp
from tickertone.operators.news import (
    filter_attributed,
    with_clean_headline,
    deduplicate_headlines,
)
from tickertone.operators.sentiment import (
    Scorer,
    mean_scores,
    merge_daily_aggregates,
    weighted_mean_scores,
    sentiment_by_day,
    with_sentiment,
)
from tickertone.operators.series import NEWS, Series
from tickertone.schemas import SENTIMENT_FEATURES, TONES, double_fields
from tickertone.sources.stored_tables import (
    DAY_NUMBER_COLUMN,
    VISIBLE_COLUMN,
    AppendTable,
    KeyedTable,
    get_distinct_day_numbers,
)
from tickertone.sources.workspace import staged
from tickertone.streaming.job import StreamJob

LATENESS_THRESHOLD = timedelta(hours=2)

_SENTIMENT_AGGREGATES = {
    "headline_count": "bigint",
    **double_fields(SENTIMENT_FEATURES),
}
SENTIMENT_DAYS = {
    "symbol": "string",
    "news_date": "date",
    "row_id": "bigint",
    "label": "int",
    **_SENTIMENT_AGGREGATES,
}
SCORED_HEADLINES = {
    "headline_id": "bigint",
    "symbol": "string",
    "published_at": "timestamp",
    "received_at": "timestamp",
    "headline": "string",
    **double_fields(TONES),
    "is_late": "boolean",
}
SENTIMENT_WINDOWS = {
    "symbol": "string",
    "window_start": "timestamp",
    **_SENTIMENT_AGGREGATES,
}
BURSTS = {
    "symbol": "string",
    "burst_start": "timestamp",
    "burst_end": "timestamp",
    **_SENTIMENT_AGGREGATES,
}


class DailySentiment(StreamJob):
    """Maintains each instrument's daily label and mean scores from a stream of ``news_days``."""

    def __init__(self, spark: SparkSession, folder: str, scorer: Scorer):
        super().__init__(spark, folder)
        self.days = KeyedTable(
            spark, f"{folder}/sentiment_days", SENTIMENT_DAYS, NEWS.columns, "news_date"
        )
        self._scorer = scorer

    def apply(self, batch: DataFrame, version: int) -> DataFrame:
        # Each use of a micro-batch rereads all its columns, including text, so the lookup uses staged aggregates.
        # Skip staging for the first batch, which needs no lookup, and for a committed one, which needs no scoring.
        needs_merge = (
            not self.days.is_new(version) and version >= self.days.next_version()
        )
        staging_context = staged if needs_merge else nullcontext
        with staging_context(sentiment_by_day(batch, self._scorer)) as batch_aggregates:
            stored_aggregates = self.days.lookup(
                batch_aggregates.select(*NEWS.columns), version
            ).drop(VISIBLE_COLUMN)
            return self.days.write(
                merge_daily_aggregates(batch_aggregates.unionByName(stored_aggregates)),
                version,
            )

    def result(self) -> DataFrame:
        return self.days.read().drop("row_id")


class HeadlineScoring(StreamJob):
    """Deduplicates, cleans, scores and stores the headlines of a ``headline_feed`` stream."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        scorer: Scorer,
        late_after: timedelta = LATENESS_THRESHOLD,
    ):
        super().__init__(spark, folder)
        self.headlines = AppendTable(
            spark, f"{folder}/headlines", SCORED_HEADLINES, "received_at"
        )
        self._scorer = scorer
        self._late_after = late_after

    def apply(self, batch: DataFrame, version: int) -> DataFrame:
        # A duplicate keeps its original arrival time, so only that day of the table needs to be checked.
        stored = self.headlines.overlapping(batch, version)
        deduplicated = deduplicate_headlines(
            batch, "symbol", "published_at", "received_at", "headline"
        )
        scored = with_sentiment(
            with_clean_headline(deduplicated.join(stored, "headline_id", "left_anti")),
            self._scorer,
        )
        is_late = F.col("received_at") > shift_timestamp(
            "published_at", self._late_after
        )
        return self.headlines.write(scored.withColumn("is_late", is_late), version)

    def result(self) -> DataFrame:
        return self.headlines.read().drop("received_at")


class SlidingSentiment(StreamJob):
    """Maintains each instrument's mean scores over sliding windows of publication time.

    Late headlines are routed to a separate table.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        scorer: Scorer,
        length: str = "24 hours",
        slide: str = "6 hours",
    ):
        super().__init__(spark, folder)
        keys = ["symbol", "window_start"]
        self.windows = KeyedTable(
            spark, f"{folder}/windows", SENTIMENT_WINDOWS, keys, "window_start"
        )
        self.too_late = AppendTable(spark, f"{folder}/too_late", SCORED_HEADLINES)
        self._scoring = HeadlineScoring(spark, folder, scorer)
        self._window = F.window("published_at", length, slide)

    def apply(self, batch: DataFrame, version: int) -> DataFrame:
        headlines = filter_attributed(self._scoring.apply(batch, version))
        changed_windows, _ = run_concurrently(
            self.spark,
            lambda: self._merge(headlines.filter(~F.col("is_late")), version),
            lambda: self.too_late.write(headlines.filter("is_late"), version),
        )
        return changed_windows

    def result(self) -> DataFrame:
        return self.windows.read()

    def _merge(self, headlines: DataFrame, version: int) -> DataFrame:
        keys = self.windows.keys
        windowed = headlines.withColumn("window_start", self._window["start"])
        stored_aggregates = self.windows.lookup(windowed.select(*keys), version).drop(
            VISIBLE_COLUMN
        )
        partial_aggregates = (
            windowed.groupBy(*keys).agg(*mean_scores()).unionByName(stored_aggregates)
        )
        return self.windows.write(
            partial_aggregates.groupBy(*keys).agg(*weighted_mean_scores()), version
        )


class NewsBursts(StreamJob):
    """Maintains bursts: sessions of at least ``min_headlines`` on-time headlines with no gap above ``session_gap``.

    A burst becomes visible once it has enough headlines, and later headlines can extend it or merge two bursts.
    Smaller sessions are stored as hidden rows, since they may still grow.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        scorer: Scorer,
        session_gap: timedelta = timedelta(minutes=30),
        min_headlines: int = 5,
    ):
        super().__init__(spark, folder)
        self.bursts = KeyedTable(
            spark, f"{folder}/bursts", BURSTS, ["symbol", "burst_start"], "burst_end"
        )
        self._scoring = HeadlineScoring(spark, folder, scorer)
        self._pause = session_gap
        self._min_headlines = min_headlines

    def apply(self, batch: DataFrame, version: int) -> DataFrame:
        headlines = filter_attributed(self._scoring.apply(batch, version)).filter(
            ~F.col("is_late")
        )
        # Headlines in the same gap-sized time bucket share a session, so pre-aggregate to reduce skew from hot symbols.
        buckets = headlines.groupBy(
            "symbol", period_number("published_at", self._pause)
        ).agg(
            F.min("published_at").alias("burst_start"),
            F.max("published_at").alias("burst_end"),
            *mean_scores(),
        )
        intervals = self._with_run_start(
            buckets.select(*BURSTS, F.lit(True).alias("is_new")).unionByName(
                self._runs_near(headlines, version).select(
                    *BURSTS, F.lit(False).alias("is_new")
                )
            )
        )
        upserts = (
            intervals.groupBy("symbol", F.col("run_start").alias("burst_start"))
            .agg(
                F.max("burst_end").alias("burst_end"),
                *weighted_mean_scores(),
                F.bool_or("is_new").alias("is_new"),
            )
            .filter("is_new")
        )
        superseded = intervals.filter(
            ~F.col("is_new") & (F.col("burst_start") > F.col("run_start"))
        )
        changes = upserts.select(*BURSTS).unionByName(
            superseded.withColumn("headline_count", F.lit(0)).select(*BURSTS)
        )
        return self.bursts.write(
            changes.withColumn(
                VISIBLE_COLUMN, F.col("headline_count") >= self._min_headlines
            ),
            version,
        )

    def result(self) -> DataFrame:
        return self.bursts.read()

    def _runs_near(self, headlines: DataFrame, version: int) -> DataFrame:
        """Return stored sessions that end late enough to merge with ``headlines``. A session's end never decreases."""
        days = get_distinct_day_numbers(
            headlines.withColumn(
                "reach", shift_timestamp("published_at", -self._pause)
            ),
            "reach",
        )
        recent = self.bursts.history(
            version, F.col(DAY_NUMBER_COLUMN) >= days[0] if days else F.lit(False)
        )
        history = recent.join(headlines.select("symbol").distinct(), "symbol", "semi")
        return self.bursts.resolve(history).filter(F.col("headline_count") > 0)

    def _with_run_start(self, intervals: DataFrame) -> DataFrame:
        series = Series(("symbol",), "burst_start")
        continues_session = F.col("burst_start") <= shift_timestamp(
            F.max("burst_end").over(series.earlier), self._pause
        )
        with_session_starts = intervals.withColumn(
            "run_start", F.when(continues_session, None).otherwise(F.col("burst_start"))
        )
        return with_session_starts.withColumn(
            "run_start", F.max("run_start").over(series.so_far)
        )
