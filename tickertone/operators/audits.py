"""Data quality audits of raw news against raw prices that explain how the feature build will handle them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.operators.grids import explode_variants
from tickertone.operators.indicators import (
    DEFAULT_PERIODS,
    closes_higher_next,
    with_indicators,
)
from tickertone.operators.prices import (
    get_latest_bars,
    with_finite_prices,
    filter_to_news_span,
)
from tickertone.operators.series import DAILY
from tickertone.schemas import OHLCV


def find_duplicate_keys(news_df: DataFrame, raw_prices_df: DataFrame) -> DataFrame:
    """Return the duplicate (symbol, date) keys in each source, with their number of distinct versions."""
    counts_by_side = {
        "news": _count_versions_per_key(news_df, "news", "news_date", ["label"]),
        "prices": _count_versions_per_key(
            with_finite_prices(raw_prices_df), "prices", "trade_date", OHLCV
        ),
    }
    findings = [
        {
            "side": side,
            "row_count": F.col(f"{side}_rows"),
            "variants": F.col(f"{side}_variants"),
            "has_match": F.isnotnull(f"{other_side}_rows"),
        }
        for side, other_side in (("news", "prices"), ("prices", "news"))
    ]
    return (
        counts_by_side["news"]
        .join(counts_by_side["prices"], ["symbol", "key_date"], "full")
        .select("symbol", "key_date", explode_variants(findings))
        .filter(F.col("row_count") > 1)
        .select("side", "symbol", "key_date", "row_count", "variants", "has_match")
    )


def _count_versions_per_key(
    df: DataFrame, side: str, date_col: str, value_cols: Sequence[str]
) -> DataFrame:
    versions_df = (
        df.filter(F.isnotnull(date_col))
        .groupBy("symbol", F.col(date_col).alias("key_date"), *value_cols)
        .count()
    )
    return versions_df.groupBy("symbol", "key_date").agg(
        F.sum("count").alias(f"{side}_rows"), F.count("*").alias(f"{side}_variants")
    )


def news_day_attrition(news_df: DataFrame, raw_prices_df: DataFrame) -> DataFrame:
    """Count, per instrument, the news dates that reach the feature table and those dropped for each reason."""
    bars_df = get_latest_bars(raw_prices_df)
    numbered_df = filter_to_news_span(bars_df, news_df).select(
        *bars_df.columns, F.row_number().over(DAILY.window).alias("bar_no")
    )
    status = F.when(F.col("bar_no") <= DEFAULT_PERIODS.look_back, "warm_up").when(
        DEFAULT_PERIODS.complete, "kept"
    )
    status_df = with_indicators(numbered_df).select(
        *DAILY.columns, status.otherwise("missing_indicator").alias("fate")
    )
    news_dates_df = news_df.groupBy(
        "symbol", F.col("news_date").alias("trade_date")
    ).count()
    return (
        news_dates_df.join(status_df, DAILY.columns, "left")
        .groupBy("symbol")
        .agg(
            F.sum(F.when(F.isnull("trade_date"), F.col("count")).otherwise(0)).alias(
                "undated_rows"
            ),
            F.count("trade_date").alias("news_dates"),
            (F.count("trade_date") - F.count("fate")).alias("no_bar"),
            *[
                F.count_if(F.col("fate") == name).alias(name)
                for name in ("warm_up", "missing_indicator", "kept")
            ],
        )
    )


def label_alignment(news_df: DataFrame, raw_prices_df: DataFrame) -> DataFrame:
    """Check each instrument for label leakage by counting the labels that match the next-day and same-day moves.

    A same-day label can be derived from ``day_return``, so a model trained on it would show inflated performance.
    """
    labels_df = (
        news_df.groupBy("symbol", F.col("news_date").alias("trade_date"))
        .agg(F.min_by("label", "row_id").alias("label"))
        .filter(F.col("label").isin(0, 1))
    )
    moves_df = get_latest_bars(raw_prices_df).select(
        *DAILY.columns,
        closes_higher_next(DAILY).alias("next_day"),
        (F.col("close_price") > DAILY.previous("close_price"))
        .cast("int")
        .alias("same_day"),
    )
    return (
        labels_df.join(moves_df.dropna(), DAILY.columns)
        .groupBy("symbol")
        .agg(
            F.count("*").alias("compared_days"),
            *[
                F.count_if(F.col("label") == F.col(move)).alias(f"{move}_matches")
                for move in ("next_day", "same_day")
            ],
        )
        .withColumn(
            "leak_suspected", F.col("same_day_matches") > F.col("next_day_matches")
        )
    )
