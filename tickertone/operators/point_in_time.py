"""Point-in-time features: to avoid look-ahead bias, each day's row uses only data received by the end of that UTC day.

An instrument's known history is append-only, except on days when a late or corrected bar arrives. One *snapshot* of
the history therefore covers all days from one such arrival to the next. A snapshot matches the final history up to the
oldest bar that has yet to arrive or change, so it reuses the indicator state at that point and computes only the rest.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertone.functions.dates import utc_date
from tickertone.operators.ema import IDLE_BARS, with_ema
from tickertone.operators.features import (
    COUNTED_FEATURES,
    join_one_to_one,
    prepare_sentiment_features,
)
from tickertone.operators.indicators import (
    DEFAULT_PERIODS,
    IndicatorPeriods,
    with_indicators,
)
from tickertone.operators.prices import get_latest_bars
from tickertone.operators.sentiment import Scorer, sentiment_by_day
from tickertone.operators.series import DAILY, Series
from tickertone.schemas import OHLCV, require_columns

_VERSIONS = Series(tuple(DAILY.columns), "known_from")
_ARRIVALS = Series(DAILY.keys, "known_from")
_BLOCK_BARS = 32


def build_point_in_time_features(
    news: DataFrame, versions: DataFrame, scorer: Scorer
) -> DataFrame:
    """Return one row per instrument and day whose news, bar and indicators were all known on that day.

    ``versions`` is the output of ``build_bar_versions``.
    """
    daily_sentiment = sentiment_by_day(_filter_on_time_news(news), scorer)
    prices = compute_point_in_time_indicators(versions).filter(DEFAULT_PERIODS.complete)
    return join_one_to_one(
        prepare_sentiment_features(daily_sentiment), prices, DAILY.columns
    ).select(*COUNTED_FEATURES)


def build_bar_versions(raw_bars: DataFrame, news: DataFrame | None = None) -> DataFrame:
    """Return every bar version that was current at the end of some day, with its validity interval.

    A version is valid from ``known_from`` (inclusive) to ``known_until`` (exclusive, null if open-ended). The highest
    known ``bar_id`` is current. A bar that arrives early counts as known from its trade date. ``bar_no`` is the rank
    of that date in the instrument's final history. The result is read several times, so materialize it first.

    ``is_wanted`` flags the bars to compute indicators for: those received by their trade date and, if wide ``news``
    is given, whose day had news by then. The other bars still count as history.
    """
    require_columns(raw_bars, ["trade_date", "received_at"], "price bars")
    dated = raw_bars.dropna(subset=["trade_date", "received_at"])
    dated = dated.withColumn(
        "known_from", F.greatest(utc_date("received_at"), "trade_date")
    )
    known_until = _VERSIONS.next("known_from").alias("known_until")
    return (
        _with_news_day_flag(get_latest_bars(dated, _VERSIONS, keep=["bar_id"]), news)
        .withColumn("bar_no", F.dense_rank().over(DAILY.window))
        .withColumn("leading_id", F.max("bar_id").over(_VERSIONS.so_far))
        .filter(F.col("bar_id") == F.col("leading_id"))
        .select(
            *DAILY.columns, "bar_no", "known_from", known_until, "is_wanted", *OHLCV
        )
    )


def compute_point_in_time_indicators(
    versions: DataFrame, periods: IndicatorPeriods = DEFAULT_PERIODS
) -> DataFrame:
    """Compute indicators for each ``is_wanted`` bar from ``build_bar_versions``, using all history known on its date.

    Cost scales with the number of bars plus, for each late arrival, the length of history not yet final at that time.
    """
    snapshots = _build_snapshots(versions)
    ema = periods.columns[1]
    final_bars = with_ema(
        versions.filter(F.isnull("known_until")), DAILY, {ema: periods.ema}
    )
    history = final_bars.unionByName(
        versions.filter(F.isnotnull("known_until")), allowMissingColumns=True
    )
    candidates = _join_snapshot_bars(
        snapshots, history, F.col("unsettled_no") - periods.look_back, F.col("last_no")
    )
    current = candidates.filter(
        "known_from <= as_of AND (known_until IS NULL OR as_of < known_until)"
    )

    snapshot_series = DAILY.split_by("as_of")
    is_output = F.col("is_wanted") & (F.col("bar_no") >= F.col("first_no"))
    state_cols = [
        F.when(F.col("bar_no") < F.col("unsettled_no"), F.col(name)).alias(name)
        for name in (ema, IDLE_BARS)
    ]
    bars = current.select(
        *snapshot_series.columns, *OHLCV, *state_cols, is_output.alias("is_served")
    )
    # Warm-up rows stay in ``bars`` with their precomputed state. Passing them separately would require a second join.
    indicators = with_indicators(bars, snapshot_series, periods, lead_in=bars.limit(0))
    return indicators.filter("is_served").select(
        *DAILY.columns, *OHLCV, *periods.columns
    )


def _filter_on_time_news(news: DataFrame) -> DataFrame:
    """Return the wide news rows received on or before their ``news_date``."""
    require_columns(news, ["symbol", "news_date", "received_at"], "wide news")
    return news.filter(utc_date("received_at") <= F.col("news_date"))


def _with_news_day_flag(bars: DataFrame, news: DataFrame | None) -> DataFrame:
    """Add ``is_wanted``, true for on-time bars. If ``news`` is given, the day must also have on-time news.

    A union lets the news days share the shuffle and sort that number the bars, whereas a join would need its own.
    """
    is_on_time = F.col("known_from") == F.col("trade_date")
    is_news = F.isnull("known_from")
    if news is None:
        return bars.withColumn("is_wanted", is_on_time)
    news_days = (
        _filter_on_time_news(news)
        .selectExpr("symbol", "news_date AS trade_date")
        .distinct()
    )
    has_news = F.bool_or(is_news).over(
        DAILY.window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    combined = bars.unionByName(news_days, allowMissingColumns=True)
    return combined.withColumn("is_wanted", is_on_time & has_news).filter(~is_news)


def _build_snapshots(versions: DataFrame) -> DataFrame:
    """Return one row per snapshot. ``as_of`` is the last day it covers, ``first_no`` and ``last_no`` bound the bars
    it covers, and all bars before ``unsettled_no`` were final by that day."""
    is_late = F.col("known_from") > F.col("trade_date")
    later_days_window = _ARRIVALS.backwards.rowsBetween(Window.unboundedPreceding, -1)
    return (
        versions.groupBy(*_ARRIVALS.columns)
        .agg(
            F.bool_or(is_late).alias("restates"),
            F.max(F.when(F.col("is_wanted"), F.col("bar_no"))).alias("own_no"),
            F.min(F.when(F.isnull("known_until"), F.col("bar_no"))).alias("settles_no"),
        )
        .withColumn("view_no", F.count_if("restates").over(_ARRIVALS.so_far))
        .withColumn("pending_no", F.min("settles_no").over(later_days_window))
        .filter(F.isnotnull("own_no"))
        .groupBy("symbol", "view_no")
        .agg(
            F.max("known_from").alias("as_of"),
            F.min("own_no").alias("first_no"),
            F.max("own_no").alias("last_no"),
            F.least(F.min("own_no"), F.min("pending_no")).alias("unsettled_no"),
        )
    )


def _join_snapshot_bars(
    snapshots: DataFrame, bars: DataFrame, first_bar_no: Column, last_bar_no: Column
) -> DataFrame:
    """Range-join each snapshot to the bars numbered ``first_bar_no`` through ``last_bar_no``.

    Including the binned bar number in the join key avoids comparing a snapshot with every bar of its instrument.
    """
    bins = F.sequence(
        F.floor(first_bar_no / _BLOCK_BARS), F.floor(last_bar_no / _BLOCK_BARS)
    )
    binned_bars = bars.withColumn("block", F.floor(F.col("bar_no") / _BLOCK_BARS))
    joined = snapshots.withColumn("block", F.explode(bins)).join(
        binned_bars, ["symbol", "block"]
    )
    return joined.filter(F.col("bar_no").between(first_bar_no, last_bar_no))
