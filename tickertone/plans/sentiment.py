"""Queries that score text and aggregate sentiment."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.functions.dates import utc_midnight
from tickertone.jobs.ingest import convert_model_outputs
from tickertone.jobs.score_store import ScoreStore, distill
from tickertone.jobs.sentiment_in_sql import (
    OUTLET_HEADLINE_SCHEMA,
    aggregate_sentiment_by_outlet,
)
from tickertone.models.transformer import BatchScorer, create_onnx_scorer
from tickertone.operators import outside_scores, sentiment
from tickertone.plans.inputs import load_lexicon, read_wide_news
from tickertone.plans.news import load_headlines
from tickertone.schemas import TONES
from tickertone.sources.tables import (
    read_parquet,
    read_table,
    repartition_if_needed,
    table_path,
)
from tickertone.sources.workspace import new_staging_path

LAST_QUARTER_START = date(2023, 10, 1)


def score_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add positive, negative and neutral probabilities to each headline in the wide news table."""
    return sentiment.with_sentiment(
        load_headlines(spark, data_dir), load_lexicon(spark, data_dir)
    )


def score_headlines_transformer(
    spark: SparkSession, data_dir: str, model_dir: str
) -> DataFrame:
    """Score each headline in the wide news table with the ONNX language model in ``model_dir``."""
    return sentiment.with_sentiment(
        load_headlines(spark, data_dir), create_onnx_scorer(spark, model_dir)
    )


def score_text_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the sentiment of long documents, flagging those truncated to the scorer's token limit."""
    scored = load_lexicon(spark, data_dir).with_logits(
        repartition_if_needed(read_table(spark, data_dir, "documents"), "doc_id"),
        "text",
    )
    return scored.withColumns(sentiment.softmax_probabilities()).select(
        "doc_id", "tokens_used", "truncated", *TONES
    )


def outlet_sentiment_in_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean sentiment per outlet in SQL, calling a batch model that outputs the neutral class first."""
    output_order = ("neu", "pos", "neg")
    classifier = load_lexicon(spark, data_dir).classifier(output_order)
    feed = read_parquet(
        spark,
        table_path(data_dir, "headline_feed"),
        OUTLET_HEADLINE_SCHEMA,
        list(OUTLET_HEADLINE_SCHEMA),
    )
    return aggregate_sentiment_by_outlet(
        feed, BatchScorer(lambda: classifier, output_order=output_order)
    )


def daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and mean sentiment per instrument and day, averaging over all 25 slots of every row."""
    return sentiment.sentiment_by_day(
        read_wide_news(spark, data_dir), load_lexicon(spark, data_dir)
    ).drop("row_id")


def daily_sentiment_filled_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily sentiment without empty slots, which bias instruments with little news towards the empty-text score."""
    news = read_wide_news(spark, data_dir)
    return sentiment.sentiment_by_day(
        news, load_lexicon(spark, data_dir), drop_empty=True
    ).drop("row_id")


def rolling_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling means of daily sentiment over the last 7 and 30 calendar days."""
    return sentiment.rolling_means(daily_sentiment(spark, data_dir), lengths=(7, 30))


def sentiment_known_at_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily sentiment without look-ahead bias, assigning each headline to the first close at which it was known."""
    feed = read_table(spark, data_dir, "headline_feed")
    bars = read_table(spark, data_dir, "price_bars")
    return sentiment.sentiment_at_close(feed, bars, load_lexicon(spark, data_dir))


def extreme_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most positive and three most negative headlines per instrument and month."""
    return sentiment.top_headlines_by_sentiment(
        read_table(spark, data_dir, "headline_feed"), load_lexicon(spark, data_dir)
    )


def sampled_sentiment_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each instrument's yearly sentiment from a random sample of at most 400 headlines."""
    return sentiment.sampled_yearly_sentiment(
        read_table(spark, data_dir, "headline_feed"), load_lexicon(spark, data_dir)
    )


def resume_headline_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a score store in two runs, the first with a 2023-10-01 cutoff, scoring each distinct text only once."""
    feed = read_table(spark, data_dir, "headline_feed")
    store = ScoreStore(
        spark, new_staging_path(spark, "score-store"), load_lexicon(spark, data_dir)
    )
    store.backfill(feed.filter(F.col("received_at") < utc_midnight(LAST_QUARTER_START)))
    store.backfill(feed)
    return store.with_uses(feed)


def logits_to_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert logits to class probabilities per headline and external scorer, quarantining malformed outputs."""
    return convert_model_outputs(
        read_table(spark, data_dir, "headline_logits"),
        new_staging_path(spark, "malformed-logits"),
    )


def daily_sentiment_from_logits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily sentiment and headline coverage for each external scorer."""
    scores = outside_scores.get_latest_scores(
        read_table(spark, data_dir, "headline_logits")
    )
    return outside_scores.external_sentiment_by_day(
        read_table(spark, data_dir, "headline_feed"), scores
    )


def scorer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the built-in scorer's sentiment classes with each external model's on the same headlines."""
    feed = read_table(spark, data_dir, "headline_feed")
    scores = outside_scores.get_latest_scores(
        read_table(spark, data_dir, "headline_logits")
    )
    return outside_scores.agreement_matrix(feed, scores, load_lexicon(spark, data_dir))


def distill_sentiment_scorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distill a lightweight scorer from ``tone_a`` outputs before October 2023, then score the full feed with it."""
    feed = read_table(spark, data_dir, "headline_feed")
    logits = read_table(spark, data_dir, "headline_logits")
    return distill(
        feed,
        logits,
        "tone_a",
        LAST_QUARTER_START,
        new_staging_path(spark, "distilled-scorer"),
    )
