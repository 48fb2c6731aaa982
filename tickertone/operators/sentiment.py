"""Sentiment scoring for headlines and aggregation of the scores by date."""

from collections.abc import Sequence
from datetime import timedelta
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertone.functions.aggregates import weighted_mean
from tickertone.functions.dates import (
    DAY,
    MICROSECOND,
    month_start,
    shift_timestamp,
    utc_date,
)
from tickertone.functions.numeric import softmax
from tickertone.operators.grids import explode_variants
from tickertone.operators.news import (
    filter_attributed,
    with_clean_headline,
    deduplicate_headlines,
    explode_headlines_with_counts,
    explode_headlines,
)
from tickertone.operators.series import DAILY, NEWS, Series
from tickertone.schemas import LOGITS, SENTIMENT_FEATURES, SLOTS, TONES, require_columns

MARKET_CLOSE = timedelta(hours=16)
"""Market close as an offset from midnight UTC."""


class Scorer(Protocol):
    """A three-class sentiment model."""

    def with_logits(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add ``pos_logit``, ``neg_logit`` and ``neu_logit`` for a text column, treating null as an empty string."""


def softmax_probabilities() -> dict[str, Column]:
    """Return the ``pos``, ``neg`` and ``neu`` probabilities as the softmax of the three logit columns."""
    return softmax({tone: F.col(logit) for tone, logit in zip(TONES, LOGITS)})


def with_sentiment(
    df: DataFrame, scorer: Scorer, text_col: str = "headline"
) -> DataFrame:
    """Add the ``pos``, ``neg`` and ``neu`` probabilities for a text column."""
    return (
        scorer.with_logits(df, text_col)
        .withColumns(softmax_probabilities())
        .select(*df.columns, *TONES)
    )


def mean_scores() -> list[Column]:
    """Return aggregate expressions for the headline count and the mean of each probability."""
    means = [
        F.avg(name.removesuffix("_avg")).alias(name) for name in SENTIMENT_FEATURES
    ]
    return [F.count("*").alias("headline_count"), *means]


def weighted_mean_scores() -> list[Column]:
    """Return aggregate expressions that merge ``mean_scores`` results, weighted by headline count."""
    means = [
        weighted_mean(name, "headline_count").alias(name) for name in SENTIMENT_FEATURES
    ]
    return [F.sum("headline_count").alias("headline_count"), *means]


def merge_daily_aggregates(
    partial_aggregates: DataFrame, series: Series = NEWS
) -> DataFrame:
    """Merge partial aggregates per series and day, taking the label of the lowest ``row_id`` even if it is null."""
    return partial_aggregates.groupBy(*series.columns).agg(
        F.min("row_id").alias("row_id"),
        F.min_by("label", "row_id").alias("label"),
        *weighted_mean_scores(),
    )


def sentiment_by_day(
    news: DataFrame, scorer: Scorer, drop_empty: bool = False, series: Series = NEWS
) -> DataFrame:
    """Aggregate wide-format news per series and day into the lowest ``row_id``, its label and the mean scores.

    Empty slots are scored as empty strings and included unless ``drop_empty`` is set. Rows with a null date are dropped.
    """
    required_cols = ["row_id", *series.columns, "label", *SLOTS]
    require_columns(news, required_cols, "wide news")
    dated_news = news.filter(F.isnotnull(series.time)).select(*required_cols)
    if drop_empty:
        headlines = explode_headlines(dated_news, drop_empty=True).withColumn(
            "headline_count", F.lit(1)
        )
    else:
        headlines = explode_headlines_with_counts(dated_news)
    scored = with_sentiment(headlines, scorer).withColumnsRenamed(
        {tone: f"{tone}_avg" for tone in TONES}
    )
    return merge_daily_aggregates(scored, series)


def rolling_means(
    daily_sentiment: DataFrame, lengths: Sequence[int], series: Series = NEWS
) -> DataFrame:
    """Average daily scores over trailing calendar windows, returning one row per series, day and ``window_days``."""
    day_window = Window.partitionBy(*series.keys).orderBy("day_no")
    aggregates = {
        "day_count": F.count("*"),
        **{name: F.avg(name) for name in SENTIMENT_FEATURES},
    }
    wide_df = daily_sentiment.withColumn(
        "day_no", F.unix_date(series.time)
    ).withColumns(
        {
            f"{name}_{days}": aggregate.over(
                day_window.rangeBetween(1 - days, Window.currentRow)
            )
            for days in lengths
            for name, aggregate in aggregates.items()
        }
    )
    variants = [
        {"window_days": days, **{name: F.col(f"{name}_{days}") for name in aggregates}}
        for days in lengths
    ]
    return wide_df.select(*series.columns, explode_variants(variants))


def sentiment_at_close(
    feed: DataFrame,
    bars: DataFrame,
    scorer: Scorer,
    market_close: timedelta = MARKET_CLOSE,
) -> DataFrame:
    """Average scores per instrument and trading day, assigning each headline to the first close at which it was known.

    Headlines are pre-aggregated by calendar day before the union with trading days, so the window that
    rolls them forward to the next close processes at most two rows per instrument and day.
    """
    known_at = F.greatest("published_at", "received_at")
    headlines = with_clean_headline(
        deduplicate_headlines(
            filter_attributed(feed), "symbol", "published_at", "received_at", "headline"
        )
    )
    daily_sentiment = (
        with_sentiment(headlines, scorer)
        .withColumn(
            "due_date",
            utc_date(shift_timestamp(known_at, DAY - market_close - MICROSECOND)),
        )
        .groupBy("symbol", "due_date")
        .agg(
            *mean_scores(),
            F.count_if(utc_date("published_at") < F.col("due_date")).alias(
                "older_count"
            ),
        )
    )
    trading_days = (
        bars.select(*DAILY.columns)
        .distinct()
        .withColumn("due_date", F.col("trade_date"))
    )
    next_close_window = (
        Window.partitionBy("symbol")
        .orderBy(F.desc("due_date"), F.desc_nulls_last("trade_date"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    carried_count = F.when(
        F.col("trade_date") > F.col("due_date"), F.col("headline_count")
    ).otherwise(F.col("older_count"))
    headline_count, *means = weighted_mean_scores()
    return (
        daily_sentiment.unionByName(trading_days, allowMissingColumns=True)
        .withColumn("trade_date", F.min("trade_date").over(next_close_window))
        .filter(F.isnotnull("headline_count") & F.isnotnull("trade_date"))
        .groupBy(*DAILY.columns)
        .agg(headline_count, F.sum(carried_count).alias("carried_count"), *means)
    )


def top_headlines_by_sentiment(
    feed: DataFrame, scorer: Scorer, top_n: int = 3
) -> DataFrame:
    """Return the most positive and most negative headlines per instrument and UTC month, ranked by logit margin."""
    feed_with_month = filter_attributed(feed).withColumn(
        "month_start", month_start(utc_date("published_at"))
    )
    headlines = with_clean_headline(
        deduplicate_headlines(feed_with_month, "symbol", "month_start", "headline")
    )
    margin = F.col("pos_logit") - F.col("neg_logit")
    polarity = F.when(margin > 0, "pos").otherwise("neg")
    rank_window = Window.partitionBy("symbol", "month_start", "side").orderBy(
        F.desc(F.abs("margin")), "headline_id"
    )
    return (
        scorer.with_logits(headlines, "headline")
        .filter(margin != 0)
        .withColumns({"margin": margin, "side": polarity})
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(
            "symbol",
            "month_start",
            "side",
            "place",
            "headline_id",
            "headline",
            "margin",
        )
    )


def sampled_yearly_sentiment(
    feed: DataFrame, scorer: Scorer, sample_size: int = 400, seed: int = 42
) -> DataFrame:
    """Estimate mean scores per instrument and UTC year by scoring only a uniform sample.

    Sampling selects the headlines with the smallest hashes, so it is deterministic across runs and each task
    emits at most ``sample_size`` rows per group.
    """
    group_cols = ["symbol", "news_year"]
    feed_with_year = filter_attributed(feed).withColumn(
        "news_year", F.year(utc_date("published_at"))
    )
    counts = (
        deduplicate_headlines(feed_with_year, *group_cols)
        .groupBy(*group_cols)
        .agg(F.count("*").alias("headline_count"))
    )
    sample_window = Window.partitionBy(*group_cols).orderBy(
        F.xxhash64("headline_id", F.lit(seed)), "headline_id"
    )
    sample_rank = F.row_number().over(sample_window)
    sample = (
        deduplicate_headlines(feed_with_year, *group_cols, "headline")
        .withColumn("draw", sample_rank)
        .filter(F.col("draw") <= sample_size)
    )
    means = (
        with_sentiment(with_clean_headline(sample), scorer)
        .groupBy(*group_cols)
        .agg(*mean_scores())
    )
    return counts.join(
        means.withColumnRenamed("headline_count", "sample_count"), group_cols
    )
