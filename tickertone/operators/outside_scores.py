"""Validate, aggregate and compare the stored raw outputs of external sentiment models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.functions.dates import utc_date
from tickertone.functions.numeric import finite, argmax_name, total
from tickertone.operators.grids import fill_grid
from tickertone.operators.latest import get_latest_rows
from tickertone.operators.news import (
    filter_attributed,
    with_clean_headline,
    deduplicate_headlines,
)
from tickertone.operators.sentiment import Scorer, mean_scores, softmax_probabilities
from tickertone.operators.series import NEWS
from tickertone.schemas import (
    HEADLINE_LOGITS,
    LOGITS,
    SENTIMENT_FEATURES,
    TONES,
    require_columns,
)


def find_malformed_outputs(outputs: DataFrame) -> DataFrame:
    """The outputs that are not three finite logits, with a ``reason``."""
    return outputs.withColumn("reason", _rejection_reason()).filter(
        F.isnotnull("reason")
    )


def get_latest_scores(outputs: DataFrame) -> DataFrame:
    """Return probabilities and ``tone`` from the valid output with the highest ``score_id`` per headline and scorer."""
    require_columns(outputs, HEADLINE_LOGITS, "model outputs")
    keys = ["headline_id", "scorer"]
    logits = [F.get("logits", index).alias(name) for index, name in enumerate(LOGITS)]
    valid = outputs.filter(_rejection_reason().isNull()).select(
        *keys, "score_id", *logits
    )
    return (
        get_latest_rows(valid, keys, "score_id")
        .withColumns({**softmax_probabilities(), "tone": _predicted_tone()})
        .drop(*LOGITS)
    )


def external_sentiment_by_day(feed: DataFrame, scores: DataFrame) -> DataFrame:
    """Compute mean scores per scorer, instrument and UTC day, with the day's total and scored headline counts."""
    headlines = deduplicate_headlines(
        filter_attributed(feed).withColumn("news_date", utc_date("published_at")),
        *NEWS.columns
    )
    counts = headlines.groupBy(*NEWS.columns).agg(F.count("*").alias("headline_count"))
    return (
        headlines.join(scores, "headline_id")
        .groupBy("scorer", *NEWS.columns)
        .agg(*mean_scores())
        .withColumnRenamed("headline_count", "scored_count")
        .join(counts, NEWS.columns)
        .select(
            "scorer",
            *NEWS.columns,
            "headline_count",
            "scored_count",
            *SENTIMENT_FEATURES
        )
    )


def agreement_matrix(feed: DataFrame, scores: DataFrame, scorer: Scorer) -> DataFrame:
    """Cross-tabulate each external scorer's tones against those of ``scorer``, with the mean total variation distance.

    Only headlines that have an external score are scored.
    """
    matched = deduplicate_headlines(feed, "headline").join(scores, "headline_id")
    distance = (
        total(
            [
                F.abs(probability - F.col(tone))
                for tone, probability in softmax_probabilities().items()
            ]
        )
        / 2
    )
    pair_stats = (
        scorer.with_logits(with_clean_headline(matched), "headline")
        .select(
            "scorer",
            _predicted_tone().alias("own_tone"),
            F.col("tone").alias("outside_tone"),
            distance.alias("distance"),
        )
        .groupBy("scorer", "own_tone", "outside_tone")
        .agg(
            F.count("*").alias("headline_count"),
            F.avg("distance").alias("mean_distance"),
        )
    )
    return fill_grid(
        pair_stats,
        ["scorer"],
        {"own_tone": TONES, "outside_tone": TONES},
        "headline_count",
    )


def _predicted_tone() -> Column:
    return argmax_name({tone: F.col(logit) for tone, logit in zip(TONES, LOGITS)})


def _rejection_reason() -> Column:
    has_non_finite = F.greatest(
        *[finite(F.get("logits", index)).isNull() for index in range(len(LOGITS))]
    )
    return (
        F.when(F.isnull("logits"), "no_logits")
        .when(F.size("logits") != len(LOGITS), "wrong_length")
        .when(has_non_finite, "not_finite")
    )
