"""Queries that replay input tables through the streaming jobs and return the stored output."""

from pyspark.sql import DataFrame, SparkSession

from tickertone.plans.inputs import load_lexicon, load_saved_model
from tickertone.sources.tables import read_table
from tickertone.sources.workspace import new_staging_path
from tickertone.streaming.job import StreamJob, replay
from tickertone.streaming.prices import DailyBars, LiveIndicators
from tickertone.streaming.sentiment import (
    DailySentiment,
    HeadlineScoring,
    NewsBursts,
    SlidingSentiment,
)
from tickertone.streaming.signals import FeatureScoring, LiveSignals, ModelMonitor


def stream_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the daily sentiment table from wide-format news, including late revisions."""
    job = DailySentiment(
        spark, new_staging_path(spark, "daily-sentiment"), load_lexicon(spark, data_dir)
    )
    return _replay(job, data_dir, "news_days")


def stream_headline_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, score and store streaming headlines, deduplicating repeated deliveries."""
    job = HeadlineScoring(
        spark,
        new_staging_path(spark, "headline-scoring"),
        load_lexicon(spark, data_dir),
    )
    return _replay(job, data_dir, "headline_feed")


def stream_sliding_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment per symbol over 24-hour windows that slide every six hours, excluding late headlines."""
    job = SlidingSentiment(
        spark,
        new_staging_path(spark, "sliding-sentiment"),
        load_lexicon(spark, data_dir),
    )
    return _replay(job, data_dir, "headline_feed")


def stream_news_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect news bursts per symbol in the headline stream and report their duration and sentiment."""
    job = NewsBursts(
        spark, new_staging_path(spark, "news-bursts"), load_lexicon(spark, data_dir)
    )
    return _replay(job, data_dir, "headline_feed")


def stream_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily bars from a stream of one-second bars, with corrections applied."""
    return _replay(
        DailyBars(spark, new_staging_path(spark, "daily-bars")),
        data_dir,
        "intraday_bars",
        arrival="bar_id",
    )


def stream_technical_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the six technical indicators as daily bars arrive, recomputing history after a late or corrected bar."""
    return _replay(
        LiveIndicators(spark, new_staging_path(spark, "live-indicators")),
        data_dir,
        "price_bars",
    )


def stream_feature_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score streaming feature rows with the saved model and keep the latest signal per symbol."""
    job = FeatureScoring(
        spark,
        new_staging_path(spark, "feature-scoring"),
        load_saved_model(spark, data_dir),
    )
    return _replay(job, data_dir, "feature_rows", arrival="row_id")


def stream_live_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end streaming pipeline: join news and bars, then publish the saved model's daily signals."""
    job = LiveSignals(
        spark,
        new_staging_path(spark, "live-signals"),
        load_lexicon(spark, data_dir),
        load_saved_model(spark, data_dir),
    )
    return _replay(job, data_dir, "price_bars", "news_days")


def stream_model_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor each model's weekly accuracy and bias towards the Up class as predictions arrive."""
    return _replay(
        ModelMonitor(spark, new_staging_path(spark, "model-monitor")),
        data_dir,
        "prediction_rows",
    )


def _replay(
    job: StreamJob, data_dir: str, *table_names: str, arrival: str = "received_at"
) -> DataFrame:
    return replay(
        job,
        {name: read_table(job.spark, data_dir, name) for name in table_names},
        arrival,
    )
