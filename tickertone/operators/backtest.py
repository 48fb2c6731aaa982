"""Long-or-flat backtests. Each signal is applied to the next period's return in its series; equity starts at 1."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertone.functions.aggregates import compound_growth, sample_std
from tickertone.functions.numeric import finite, up_label
from tickertone.operators.grids import explode_variants
from tickertone.operators.series import DAILY, Series
from tickertone.schemas import quoted, require_columns

TRADING_DAYS_PER_YEAR = 252
# Moving averages within this tolerance count as equal, so floating-point noise on a flat price triggers no signal.
CROSSOVER_MARGIN = 1e-9


def with_next_return(df: DataFrame, series: Series) -> DataFrame:
    """Add the forward return ``return_next`` and drop rows where it is null. Expects one row per series and time."""
    require_columns(df, [*series.columns, "day_return"], "backtest input")
    return df.withColumn("return_next", series.next(finite("day_return"))).filter(
        F.isnotnull("return_next")
    )


def equity_curves(signals_df: DataFrame, series: Series) -> DataFrame:
    """Add per-period returns and cumulative equity for the strategy and for buy-and-hold."""
    require_columns(signals_df, ["pred_label"], "backtest input")
    return with_next_return(signals_df, series).withColumns(
        {
            "strat_return": _strategy_return(),
            "bh_return": F.col("return_next"),
            "strat_cum": compound_growth(_strategy_return()).over(series.so_far),
            "bh_cum": compound_growth("return_next").over(series.so_far),
        }
    )


def compute_final_equity(signals_df: DataFrame, series: Series) -> DataFrame:
    """Compute the final strategy and buy-and-hold equity of each series."""
    require_columns(signals_df, ["pred_label"], "backtest input")
    date_range = [
        F.min(series.time).alias("first_date"),
        F.max(series.time).alias("last_date"),
    ]
    return (
        with_next_return(signals_df, series)
        .groupBy(*series.keys)
        .agg(*date_range, *_period_counts(), *_final_capital())
    )


def threshold_cost_grid(
    predictions_df: DataFrame,
    series: Series,
    threshold_percents: Sequence[int],
    costs_bps: Sequence[int],
) -> DataFrame:
    """Compute final equity for every entry threshold and transaction cost, starting flat with no final liquidation.

    Thresholds are aggregated as columns and costs are applied afterwards, so the grid does not fan out period rows.
    """
    threshold_cols = {}
    aggregations = [F.count("*").alias("periods")]
    for percent in threshold_percents:
        position = up_label("pred_prob", percent / 100)
        previous_position = F.coalesce(
            up_label("previous_prob", percent / 100), F.lit(0)
        )
        metrics = {
            "long_periods": F.sum(position),
            "switches": F.count_if(position != previous_position),
            "growth": compound_growth(position * F.col("return_next")),
        }
        aggregations.append(
            F.struct(*[metric.alias(name) for name, metric in metrics.items()]).alias(
                f"at_{percent}"
            )
        )
        threshold_cols[percent] = F.col(f"at_{percent}")

    grid = [
        {
            "threshold_pct": percent,
            "cost_bps": cost,
            "periods": F.col("periods"),
            "long_periods": result["long_periods"],
            "switches": result["switches"],
            "strat_final": result["growth"]
            * F.pow(F.lit(1 - cost / 10_000), result["switches"]),
        }
        for percent, result in threshold_cols.items()
        for cost in costs_bps
    ]
    periods_df = with_next_return(predictions_df, series).withColumn(
        "previous_prob", series.previous("pred_prob")
    )
    return (
        periods_df.groupBy(*series.keys)
        .agg(*aggregations)
        .select(*series.keys, explode_variants(grid))
    )


def compute_risk_summary(
    signals_df: DataFrame, series: Series, periods_per_year: int = TRADING_DAYS_PER_YEAR
) -> DataFrame:
    """Compute annualized volatility, Sharpe ratio and maximum drawdown for the strategy and for buy-and-hold."""
    prefixes = {"strategy": "strat", "buy_hold": "bh"}
    annualization_factor = math.sqrt(periods_per_year)
    drawdowns, summaries = {}, []
    for curve, prefix in prefixes.items():
        returns = F.col(f"{prefix}_return")
        equity = F.col(f"{prefix}_cum")
        peak = F.greatest(F.max(equity).over(series.so_far), F.lit(1.0))
        drawdowns[f"{prefix}_drawdown"] = 1 - equity / peak
        summaries.append(
            F.struct(
                F.lit(curve).alias("curve"),
                F.count("*").alias("periods"),
                (sample_std(returns) * annualization_factor).alias("volatility"),
                (
                    F.try_divide(F.avg(returns), sample_std(returns))
                    * annualization_factor
                ).alias("sharpe"),
                F.max(f"{prefix}_drawdown").alias("max_drawdown"),
            )
        )
    return (
        equity_curves(signals_df, series)
        .withColumns(drawdowns)
        .groupBy(*series.keys)
        .agg(F.array(summaries).alias("summaries"))
        .select(*series.keys, F.inline_outer("summaries"))
    )


def extract_trades(signals_df: DataFrame, series: Series) -> DataFrame:
    """Return one row per trade (a run of consecutive long periods), with its growth and whether it is still open."""
    # Gaps and islands: the running count of flat periods is constant within a trade and differs between trades.
    trade_cols = {
        "trade_no": F.count_if(F.col("pred_label") != 1).over(series.so_far),
        "is_last": series.next(series.time).isNull(),
    }
    return (
        with_next_return(signals_df, series)
        .withColumns(trade_cols)
        .filter(F.col("pred_label") == 1)
        .groupBy(*series.keys, "trade_no")
        .agg(
            F.min(series.time).alias("entry_date"),
            F.max(series.time).alias("last_date"),
            F.count("*").alias("periods"),
            compound_growth("return_next").alias("growth"),
            F.bool_or("is_last").alias("still_open"),
        )
        .drop("trade_no")
    )


def backtest_top_k_portfolio(
    predictions_df: DataFrame, portfolio_keys: Sequence[str], size: int
) -> DataFrame:
    """Backtest an equal-weight portfolio of each day's top ``size`` Up predictions against the equal-weight market."""
    portfolio = Series(tuple(portfolio_keys), "trade_date")
    valid_df = predictions_df.filter(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in portfolio.columns)
    )
    periods_df = with_next_return(valid_df, portfolio.split_by("symbol"))
    # Spark also applies the rank limit before the shuffle, so no task receives all instruments of a day.
    confidence_rank = F.row_number().over(
        Window.partitionBy(*portfolio.columns).orderBy(F.desc("pred_prob"), "symbol")
    )
    strategy_df = (
        periods_df.filter(F.col("pred_label") == 1)
        .withColumn("place", confidence_rank)
        .filter(F.col("place") <= size)
        .groupBy(*portfolio.columns)
        .agg((1 + F.avg("return_next")).alias("strat_growth"))
    )
    # Reading the same rows and columns as the ranking lets Spark reuse the shuffle exchanges of ``periods_df``.
    market_df = periods_df.groupBy(*portfolio.columns).agg(
        F.count("pred_prob").alias("candidates"),
        F.least(F.count_if(F.col("pred_label") == 1), F.lit(size)).alias("held"),
        (1 + F.avg("return_next")).alias("market_growth"),
    )
    return (
        market_df.join(strategy_df, portfolio.columns, "left")
        .fillna({"strat_growth": 1.0})
        .select(
            *portfolio.columns,
            "candidates",
            "held",
            "strat_growth",
            "market_growth",
            F.product("strat_growth").over(portfolio.so_far).alias("strat_cum"),
            F.product("market_growth").over(portfolio.so_far).alias("market_cum"),
        )
    )


def backtest_ma_crossover(
    indicators_df: DataFrame, fast_col: str = "ema_10", slow_col: str = "sma_20"
) -> DataFrame:
    """Backtest, per instrument, a strategy that is long while the fast moving average is above the slow one."""
    signals_df = indicators_df.withColumn(
        "pred_label", (F.col(fast_col) - F.col(slow_col) > CROSSOVER_MARGIN).cast("int")
    )
    return (
        with_next_return(signals_df, DAILY)
        .withColumn("crossed", F.col("pred_label") != DAILY.previous("pred_label"))
        .groupBy("symbol")
        .agg(
            *_period_counts(),
            F.count_if("crossed").alias("crossings"),
            *_final_capital(),
        )
    )


def _strategy_return() -> Column:
    return F.col("pred_label") * F.col("return_next")


def _period_counts() -> list[Column]:
    return [
        F.count("*").alias("periods"),
        F.count_if(F.col("pred_label") == 1).alias("long_periods"),
    ]


def _final_capital() -> list[Column]:
    return [
        compound_growth(_strategy_return()).alias("strat_final"),
        compound_growth("return_next").alias("bh_final"),
    ]
