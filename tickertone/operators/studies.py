"""Analyses of the relationship between sentiment and returns."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.functions.aggregates import pearson_corr, fraction_where
from tickertone.functions.numeric import finite
from tickertone.operators.asof import AsofLookup, asof_join
from tickertone.operators.backtest import with_next_return
from tickertone.operators.indicators import simple_return
from tickertone.operators.running_totals import with_running_totals
from tickertone.operators.series import DAILY


def lead_lag_correlations(
    daily_sentiment: DataFrame, bars: DataFrame, max_lag: int = 5, min_pairs: int = 10
) -> DataFrame:
    """Correlate net sentiment with returns per instrument at each bar offset from ``-max_lag`` to ``max_lag``."""
    shifted_returns = [
        F.lead("day_return", offset).over(DAILY.window)
        for offset in range(-max_lag, max_lag + 1)
    ]
    returns = bars.withColumn("day_return", simple_return(DAILY)).withColumn(
        "nearby", F.array(shifted_returns)
    )
    net_sentiment = daily_sentiment.select(
        "symbol",
        F.col("news_date").alias("trade_date"),
        (F.col("pos_avg") - F.col("neg_avg")).alias("net"),
    )
    return (
        returns.join(net_sentiment, DAILY.columns)
        .select("symbol", "net", F.posexplode("nearby").alias("index", "day_return"))
        .filter(F.isnotnull("day_return"))
        .groupBy("symbol", (F.col("index") - max_lag).alias("bar_offset"))
        .agg(
            F.count("*").alias("pair_count"),
            pearson_corr("net", "day_return").alias("correlation"),
        )
        .filter(F.col("pair_count") >= min_pairs)
    )


def quintile_returns(features: DataFrame) -> DataFrame:
    """Rank each date's instruments into net sentiment quintiles and summarize next-period returns by year and quintile.

    ``features`` must have one row per instrument and date. Dates with fewer than five valid rows are skipped.
    """
    net_sentiment = (finite("pos_avg") - finite("neg_avg")).alias("net")
    valid_df = (
        with_next_return(features, DAILY)
        .select(*DAILY.columns, net_sentiment, "return_next")
        .filter(F.isnotnull("net"))
    )
    ranked_df = with_running_totals(
        valid_df, ["trade_date"], ["net", "symbol"], {"rows": F.lit(1)}
    )
    quintile = F.expr("int(5 * (rows_so_far - 1) DIV rows_total) + 1")
    return (
        ranked_df.filter(F.col("rows_total") >= 5)
        .groupBy(F.year("trade_date").alias("trade_year"), quintile.alias("quintile"))
        .agg(
            F.count("*").alias("row_count"),
            F.avg("return_next").alias("mean_return_next"),
            fraction_where(F.col("return_next") > 0).alias("up_share"),
        )
    )


def with_price_reaction(
    headlines: DataFrame,
    bars: DataFrame,
    horizon: timedelta = timedelta(hours=1),
    tolerance: timedelta = timedelta(hours=96),
) -> DataFrame:
    """Add the last price before publication, the first price at least ``horizon`` after it, and the return between them.

    Both prices must be within ``tolerance`` of publication; the default covers a long weekend.
    """
    lookups = [
        AsofLookup(
            {"before_time": "bar_time", "before_price": "close_price"},
            tolerance,
            allow_equal=False,
        ),
        AsofLookup(
            {"after_time": "bar_time", "after_price": "close_price"},
            tolerance - horizon,
            forward=True,
            offset=horizon,
        ),
    ]
    valid_bars = bars.filter(F.col("close_price") > 0)
    joined_df = asof_join(
        headlines, valid_bars, ["symbol"], "published_at", "bar_time", lookups
    )
    return joined_df.withColumn(
        "reaction", F.try_divide("after_price", "before_price") - 1
    )
