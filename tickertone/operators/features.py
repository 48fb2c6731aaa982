"""The feature table: daily sentiment joined one-to-one with prices and indicators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertone.operators.indicators import (
    closes_higher_next,
    compute_complete_indicators,
)
from tickertone.operators.prices import get_latest_bars, filter_to_news_span
from tickertone.operators.sentiment import Scorer, sentiment_by_day
from tickertone.operators.series import DAILY
from tickertone.schemas import FEATURE_TABLE, INDICATORS, OHLCV, SENTIMENT_FEATURES

COUNTED_FEATURES = (
    *DAILY.columns,
    "label",
    "headline_count",
    *SENTIMENT_FEATURES,
    *OHLCV,
    *INDICATORS,
)
"""The feature table columns plus the number of headlines in each day's sentiment averages."""


def join_one_to_one(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join that fails at execution time if either side has a duplicate join key, even an unmatched one.

    A single aggregation both matches and counts the rows, so validation needs no extra pass and an
    expensive input is not computed twice.
    """
    value_cols = [name for name in (*left.columns, *right.columns) if name not in keys]
    unioned = left.withColumn("_left", F.lit(True)).unionByName(
        right.withColumn("_right", F.lit(True)), allowMissingColumns=True
    )
    merged = (
        unioned.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(
            F.count("_left").alias("_left"),
            F.count("_right").alias("_right"),
            *[F.first(name, ignorenulls=True).alias(name) for name in value_cols],
        )
    )
    return merged.filter(_check_one_to_one_match(keys)).select(*keys, *value_cols)


def join_co_partitioned(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Variant of ``join_one_to_one`` for identically bucketed tables, whose partitioning a union would discard.

    The per-key counts reuse the sort order that the join already requires, so there is no shuffle.
    """
    key_count = F.count("*").over(Window.partitionBy(*keys))
    left, right = (df.dropna(subset=list(keys)) for df in (left, right))
    joined = left.withColumn("_left", key_count).join(
        right.withColumn("_right", key_count), list(keys), "full"
    )
    return joined.filter(_check_one_to_one_match(keys)).drop("_left", "_right")


def _check_one_to_one_match(keys: Sequence[str]) -> Column:
    side = F.when(F.col("_left") > 1, "left").otherwise("right")
    error_message = F.concat_ws(
        " ",
        F.lit("join is not one to one: the"),
        side,
        F.lit("side repeats the key"),
        *keys,
    )
    is_matched = F.col("_left") + F.col("_right") == 2
    return F.when(
        F.greatest("_left", "_right") > 1, F.raise_error(error_message)
    ).otherwise(is_matched)


def prepare_sentiment_features(daily_sentiment: DataFrame) -> DataFrame:
    """Select the daily sentiment features, renaming ``news_date`` to match the join key."""
    return daily_sentiment.selectExpr(
        "symbol",
        "news_date AS trade_date",
        "label",
        "headline_count",
        *SENTIMENT_FEATURES,
    )


def prepare_price_features(bars: DataFrame, news: DataFrame) -> DataFrame:
    """Filter deduplicated bars to each instrument's news date range, compute indicators and keep complete rows."""
    return compute_complete_indicators(
        filter_to_news_span(bars, news).select(*DAILY.columns, *OHLCV)
    )


def build_daily_features(
    daily_sentiment: DataFrame, bars: DataFrame, news: DataFrame
) -> DataFrame:
    """Join sentiment and deduplicated bars into ``COUNTED_FEATURES``. ``news`` sets each instrument's date range."""
    return join_one_to_one(
        prepare_sentiment_features(daily_sentiment),
        prepare_price_features(bars, news),
        DAILY.columns,
    ).select(*COUNTED_FEATURES)


def build_feature_table(
    news: DataFrame, raw_bars: DataFrame, scorer: Scorer
) -> DataFrame:
    """Build one row per instrument and day present in both the raw wide-format news and the raw daily bars.

    Prices start on an instrument's first news date, so its first 19 bars are lost to indicator warm-up. News on a
    day without a complete bar is dropped rather than moved to another date.
    """
    return build_daily_features(
        sentiment_by_day(news, scorer), get_latest_bars(raw_bars), news
    ).select(*FEATURE_TABLE)


def build_market_feature_table(
    news: DataFrame, raw_bars: DataFrame, scorer: Scorer, market_symbol: str
) -> DataFrame:
    """Build features for every priced instrument from one market-wide symbol's news, deriving labels from prices."""
    market_sentiment = sentiment_by_day(
        news.filter(F.col("symbol") == market_symbol), scorer
    )
    sentiment_features = market_sentiment.select(
        F.col("news_date").alias("trade_date"), *SENTIMENT_FEATURES
    )
    price_features = compute_complete_indicators(
        get_latest_bars(raw_bars).withColumn("label", closes_higher_next(DAILY))
    )
    # Safe to broadcast: there is only one row per date, regardless of news volume.
    return price_features.join(F.broadcast(sentiment_features), "trade_date").select(
        *FEATURE_TABLE
    )
