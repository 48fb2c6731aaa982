"""Queries that profile the features and analyse the relationship between sentiment and returns."""

from pyspark.sql import DataFrame, SparkSession

from tickertone.operators import profiling, studies
from tickertone.operators.event_study import compute_abnormal_returns
from tickertone.operators.latest import get_latest_rows
from tickertone.operators.news import filter_attributed, with_clean_headline
from tickertone.operators.sentiment import with_sentiment
from tickertone.operators.series import DAILY
from tickertone.plans.features import MARKET_INDEX
from tickertone.plans.inputs import read_daily_bars, load_lexicon, read_intraday_bars
from tickertone.plans.sentiment import daily_sentiment, daily_sentiment_filled_slots
from tickertone.schemas import FEATURES
from tickertone.sources.tables import read_table, repartition_if_needed


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the missing count, range, mean and standard deviation of each model feature by class."""
    return profiling.profile_by_class(read_table(spark, data_dir, "feature_rows"))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the features and label to detect redundancy or target leakage."""
    features_df = repartition_if_needed(
        read_table(spark, data_dir, "feature_rows"), "row_id"
    )
    return profiling.pairwise_correlations(features_df, ["label", *FEATURES])


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's monthly drift, using the first half of the dates as the baseline."""
    return profiling.monthly_drift(read_table(spark, data_dir, "feature_rows"))


def approx_feature_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate edges of 256 equal-frequency bins for each model feature."""
    return profiling.approximate_bin_edges(
        read_table(spark, data_dir, "feature_rows"), bins=256
    )


def sentiment_return_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate sentiment with returns at leads and lags of up to five bars."""
    return studies.lead_lag_correlations(
        daily_sentiment(spark, data_dir), read_daily_bars(spark, data_dir)
    )


def sentiment_quintile_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank symbols into daily sentiment quintiles and aggregate their forward returns by year."""
    return studies.quintile_returns(
        get_latest_rows(
            read_table(spark, data_dir, "feature_rows"), DAILY.columns, "row_id"
        )
    )


def headline_price_reaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each headline's sentiment to its symbol's prices just before publication and one hour after."""
    keys = ["headline_id", "symbol", "published_at"]
    feed = repartition_if_needed(
        filter_attributed(read_table(spark, data_dir, "headline_feed")), "headline_id"
    )
    # Score before deduplicating to keep the headline text out of all downstream shuffles.
    scored = (
        with_sentiment(with_clean_headline(feed), load_lexicon(spark, data_dir))
        .select(*keys, "pos", "neg")
        .dropDuplicates(keys)
    )
    return studies.with_price_reaction(scored, read_intraday_bars(spark, data_dir))


def news_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute abnormal returns against the market index around days of strongly positive or negative news."""
    return compute_abnormal_returns(
        daily_sentiment_filled_slots(spark, data_dir),
        read_daily_bars(spark, data_dir),
        MARKET_INDEX,
    )
