"""Market-model event study of abnormal returns around strong news sentiment (MacKinlay, 1997)."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickertone.operators.indicators import simple_return
from tickertone.operators.series import DAILY

# Round before applying the threshold so that floating-point summation order cannot affect borderline days.
_SENTIMENT_DECIMALS = 8
# Far larger than the number of dates, so a shifted event sorts after the end of any series.
_EVENT_SHIFT = 2**40


@dataclass(frozen=True)
class EventStudyConfig:
    """The event window spans ``reach`` rows on each side; the estimation window is up to ``baseline`` rows before it."""

    least_sentiment: float = 0.5
    reach: int = 5
    baseline: int = 120
    least_baseline: int = 20

    def __post_init__(self):
        if self.reach < 1 or not 2 <= self.least_baseline <= self.baseline:
            raise ValueError(
                f"an event study needs a positive reach and two baseline rows at least: {self}"
            )


def compute_abnormal_returns(
    daily_sentiment: DataFrame,
    bars: DataFrame,
    market_symbol: str,
    config: EventStudyConfig = EventStudyConfig(),
) -> DataFrame:
    """Return one row per instrument and day whose absolute net sentiment, ``pos_avg - neg_avg``, meets the threshold.

    Only dates on which both the instrument and the market have a return are used. Instrument returns are regressed on
    market returns over the estimation window to get ``alpha`` and ``beta``, and the residuals are summed before, on and
    after the event date. Events with too few estimation rows, constant market returns or an incomplete event window are
    skipped. Overlapping events are evaluated independently.
    """
    returns = bars.select(*DAILY.columns, simple_return(DAILY).alias("own")).filter(
        F.isnotnull("own")
    )
    market_returns = returns.filter(F.col("symbol") == market_symbol).select(
        "trade_date", F.col("own").alias("market")
    )
    # Safe to broadcast: there is only one row per date.
    joined = returns.filter(F.col("symbol") != market_symbol).join(
        F.broadcast(market_returns), "trade_date"
    )

    net_sentiment = F.round(
        F.col("pos_avg") - F.col("neg_avg"), _SENTIMENT_DECIMALS
    ).alias("net_sentiment")
    candidates = daily_sentiment.select(
        "symbol", F.col("news_date").alias("trade_date"), net_sentiment
    )
    events = candidates.filter(F.abs("net_sentiment") >= config.least_sentiment)

    baseline = _event_window(-config.reach - config.baseline, -config.reach - 1)
    pre_event = _event_window(-config.reach, -1)
    event_day = _event_window(0, 0)
    post_event = _event_window(1, config.reach)
    window_stats = _append_shifted_events(joined, events).select(
        *DAILY.columns,
        "net_sentiment",
        (F.first("trade_date").over(event_day) == F.col("trade_date")).alias(
            "in_series"
        ),
        *[F.first(name).over(event_day).alias(name) for name in ("own", "market")],
        F.count("*").over(baseline).alias("baseline_rows"),
        (F.min("market").over(baseline) < F.max("market").over(baseline)).alias(
            "market_varies"
        ),
        F.regr_slope("own", "market").over(baseline).alias("beta"),
        F.count("*").over(post_event).alias("later_rows"),
        *[
            F.avg(name).over(baseline).alias(f"{name}_mean")
            for name in ("own", "market")
        ],
        *[
            F.sum(name).over(pre_event).alias(f"{name}_before")
            for name in ("own", "market")
        ],
        *[
            F.sum(name).over(post_event).alias(f"{name}_after")
            for name in ("own", "market")
        ],
    )

    def beta_adjusted_return(suffix: str) -> Column:
        return F.col(f"own{suffix}") - F.col("beta") * F.col(f"market{suffix}")

    has_enough_rows = (F.col("baseline_rows") >= config.least_baseline) & (
        F.col("later_rows") == config.reach
    )
    return (
        window_stats.filter(
            F.col("in_series") & has_enough_rows & F.col("market_varies")
        )
        .withColumn("alpha", beta_adjusted_return("_mean"))
        .select(
            *[
                "symbol",
                F.col("trade_date").alias("event_date"),
                "net_sentiment",
                "baseline_rows",
                "alpha",
                "beta",
            ],
            (beta_adjusted_return("_before") - config.reach * F.col("alpha")).alias(
                "abnormal_before"
            ),
            (beta_adjusted_return("") - F.col("alpha")).alias("abnormal_day"),
            (beta_adjusted_return("_after") - config.reach * F.col("alpha")).alias(
                "abnormal_after"
            ),
        )
    )


def _append_shifted_events(returns: DataFrame, events: DataFrame) -> DataFrame:
    """Number the returns in ``place`` and append each event ``_EVENT_SHIFT`` after the last row on or before its date.

    Spark recomputes a sliding frame for every row. The shift leaves the frames of all non-event rows empty.
    """
    row_number = F.count("own").over(
        DAILY.window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    shift = F.when(F.isnotnull("net_sentiment"), _EVENT_SHIFT).otherwise(0)
    return returns.unionByName(events, allowMissingColumns=True).withColumn(
        "place", row_number + shift
    )


def _event_window(start: int, end: int) -> WindowSpec:
    """Return a window over row offsets ``start`` to ``end`` from an event. The frame is empty for non-event rows."""
    return (
        Window.partitionBy(*DAILY.keys)
        .orderBy("place")
        .rangeBetween(start - _EVENT_SHIFT, end - _EVENT_SHIFT)
    )
