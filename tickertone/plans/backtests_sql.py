"""DuckDB reference queries for ``plans.backtests``."""

from tickertone.plans.evaluation_sql import CURRENT_PREDICTIONS
from tickertone.plans.indicators_sql import DAILY_INDICATORS
from tickertone.plans.scoring_sql import SCORED_ROWS

_SERIES = "WINDOW series AS (PARTITION BY model_name, symbol ORDER BY trade_date)"
_COUNTS = "count(*) AS periods, count(*) FILTER (pred_label = 1) AS long_periods"
_CAPITAL = "product(1 + pred_label * return_next) AS strat_final, product(1 + return_next) AS bh_final"


def _periods_sql(signals: str, keys: str) -> str:
    return f"""
    SELECT *, lead(day_return) OVER (PARTITION BY {keys} ORDER BY trade_date) AS return_next
    FROM ({signals}) QUALIFY isfinite(return_next)"""


def _final_values_sql(signals: str, keys: str) -> str:
    return f"""
    SELECT {keys}, min(trade_date) AS first_date, max(trade_date) AS last_date, {_COUNTS}, {_CAPITAL}
    FROM ({_periods_sql(signals, keys)}) GROUP BY ALL"""


_PERIODS = _periods_sql(CURRENT_PREDICTIONS, "model_name, symbol")

EQUITY_CURVES = f"""
    SELECT model_name, symbol, trade_date, pred_label, return_next, pred_label * return_next AS strat_return,
        return_next AS bh_return, product(1 + pred_label * return_next) OVER series AS strat_cum,
        product(1 + return_next) OVER series AS bh_cum
    FROM ({_PERIODS}) {_SERIES}"""

FINAL_VALUES = _final_values_sql(CURRENT_PREDICTIONS, "model_name, symbol")

SAVED_MODEL_FINAL_VALUES = _final_values_sql(
    f"SELECT * FROM ({SCORED_ROWS}) QUALIFY row_id = max(row_id) OVER (PARTITION BY symbol, trade_date)",
    "symbol",
)

THRESHOLD_COST_GRID = f"""
    SELECT model_name, symbol, threshold_pct, cost_bps, count(*) AS periods, count(*) FILTER (held = 1) AS long_periods,
        count(*) FILTER (held <> held_before) AS switches,
        product(1 + held * return_next) * pow(1 - cost_bps / 10000, switches) AS strat_final
    FROM (
        SELECT *, (pred_prob >= threshold_pct / 100)::INT AS held,
            lag(held, 1, 0) OVER (PARTITION BY model_name, symbol, threshold_pct, cost_bps ORDER BY trade_date)
                AS held_before
        FROM (
            SELECT *, unnest([0, 5, 20]) AS cost_bps
            FROM (SELECT *, unnest([50, 55, 60]) AS threshold_pct FROM ({_PERIODS}))
        )
    )
    GROUP BY 1, 2, 3, 4"""

RISK_SUMMARY = f"""
    SELECT model_name, symbol, curve, count(*) AS periods,
        CASE WHEN count(DISTINCT gain) > 1 THEN stddev_samp(gain) * sqrt(252) WHEN periods > 1 THEN 0 END AS volatility,
        avg(gain) * 252 / nullif(volatility, 0) AS sharpe, max(1 - capital / peak) AS max_drawdown
    FROM (
        SELECT *, greatest(1, max(capital) OVER (PARTITION BY model_name, symbol, curve ORDER BY trade_date)) AS peak
        FROM (
            SELECT *, unnest(['strategy', 'buy_hold']) AS curve, unnest([strat_return, bh_return]) AS gain,
                unnest([strat_cum, bh_cum]) AS capital
            FROM ({EQUITY_CURVES})
        )
    )
    GROUP BY 1, 2, 3"""

TRADES = f"""
    SELECT model_name, symbol, entry_date, max(trade_date) AS last_date, count(*) AS periods,
        product(1 + return_next) AS growth, last_date = max(series_end) AS still_open
    FROM (
        SELECT *, max(CASE WHEN enters THEN trade_date END) OVER series AS entry_date,
            max(trade_date) OVER (PARTITION BY model_name, symbol) AS series_end
        FROM (SELECT *, pred_label > lag(pred_label, 1, 0) OVER series AS enters FROM ({_PERIODS}) {_SERIES})
        {_SERIES}
    )
    WHERE pred_label = 1
    GROUP BY 1, 2, 3"""

TOP_FIVE_PORTFOLIO = f"""
    SELECT *, product(strat_growth) OVER portfolio AS strat_cum, product(market_growth) OVER portfolio AS market_cum
    FROM (
        SELECT model_name, trade_date, count(*) AS candidates, count(*) FILTER (chosen) AS held,
            1 + coalesce(avg(return_next) FILTER (chosen), 0) AS strat_growth, 1 + avg(return_next) AS market_growth
        FROM (
            SELECT *, pred_label = 1 AND row_number() OVER (
                PARTITION BY model_name, trade_date, pred_label ORDER BY pred_prob DESC, symbol) <= 5 AS chosen
            FROM ({_PERIODS})
        )
        GROUP BY ALL
    )
    WINDOW portfolio AS (PARTITION BY model_name ORDER BY trade_date)"""

CROSSOVER_RESULTS = f"""
    SELECT symbol, {_COUNTS}, count(*) FILTER (crossed) AS crossings, {_CAPITAL}
    FROM (
        SELECT *, pred_label <> lag(pred_label) OVER (PARTITION BY symbol ORDER BY trade_date) AS crossed
        FROM ({_periods_sql(f"SELECT *, (ema_10 - sma_20 > 1e-9)::INT AS pred_label FROM ({DAILY_INDICATORS})", "symbol")})
    )
    GROUP BY ALL"""
