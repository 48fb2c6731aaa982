"""DuckDB SQL equivalents of the queries in ``plans.indicators``."""

from tickertone.plans.prices_sql import DAILY_BARS, LATEST_INTRADAY_BARS, resample_sql

HAS_ALL_INDICATORS = (
    "day_return + ema_10 + sma_20 + rsi_14 + atr_14 + volume_lag1 IS NOT NULL"
)


def _moves(bars_sql: str, time_col: str) -> str:
    return f"""
    SELECT *, close_price / nullif(previous, 0) - 1 AS day_return,
        CASE WHEN close_price - previous IS NOT NULL THEN greatest(close_price - previous, 0) END AS gain,
        CASE WHEN close_price - previous IS NOT NULL THEN greatest(previous - close_price, 0) END AS loss,
        greatest(high_price - low_price, abs(high_price - previous), abs(low_price - previous)) AS true_range
    FROM (
        SELECT *, row_number() OVER series AS bar_no, lag(close_price) OVER series AS previous,
            (lag(volume) OVER series)::DOUBLE AS volume_lag1
        FROM ({bars_sql}) WINDOW series AS (PARTITION BY symbol ORDER BY {time_col})
    )"""


def _mean(column: str, period: int) -> str:
    window = f"(PARTITION BY symbol ORDER BY bar_no ROWS {period - 1} PRECEDING)"
    return f"CASE WHEN count({column}) OVER {window} = {period} THEN avg({column}) OVER {window} END"


def _ema(span: int, over: str = "OVER (PARTITION BY symbol ORDER BY bar_no)") -> str:
    """Build an EMA expression that reduces the (bar number, close) pairs so far, skipping null closes."""
    alpha = f"(2 / {span + 1})"
    decay = f"pow(1 - {alpha}, bar[1] - state[1])"
    closes = f"nullif(list([bar_no::DOUBLE, close_price]) FILTER (close_price IS NOT NULL) {over}, [])"
    return f"""list_reduce({closes if over else f"list_sort({closes})"},
        lambda state, bar: [bar[1], ({decay} * state[2] + {alpha} * bar[2]) / ({decay} + {alpha})])[2]"""


_ROLLING_INDICATORS = f"""{_mean("close_price", 20)} AS sma_20,
    100 * {_mean("gain", 14)} / nullif({_mean("gain", 14)} + {_mean("loss", 14)}, 0) AS rsi_14,
    {_mean("true_range", 14)} AS atr_14"""


def with_indicators(bars_sql: str, time_col: str = "trade_date") -> str:
    """Return SQL that adds the six indicators to ``bars_sql``, null where undefined."""
    return f"""
    SELECT * EXCLUDE (bar_no, previous, volume_lag1, gain, loss, true_range), {_ema(10)} AS ema_10, {_ROLLING_INDICATORS},
        volume_lag1
    FROM ({_moves(bars_sql, time_col)})"""


def latest_indicators_sql(bars_sql: str) -> str:
    """Return SQL for each symbol's latest daily bar with the six indicators."""
    return f"""
    WITH moves AS MATERIALIZED ({_moves(bars_sql, "trade_date")})
    SELECT * FROM (SELECT *, {_ROLLING_INDICATORS} FROM moves)
    JOIN (SELECT symbol, max(bar_no) AS bar_no, {_ema(10, over="")} AS ema_10 FROM moves GROUP BY symbol)
        USING (symbol, bar_no)"""


DAILY_MOVES = _moves(DAILY_BARS, "trade_date")

DAILY_INDICATORS = (
    f"SELECT * FROM ({with_indicators(DAILY_BARS)}) WHERE {HAS_ALL_INDICATORS}"
)

INTRADAY_INDICATORS = f"SELECT * FROM ({with_indicators(LATEST_INTRADAY_BARS, 'bar_time')}) WHERE {HAS_ALL_INDICATORS}"

WEEKLY_INDICATORS = with_indicators(
    resample_sql(
        DAILY_BARS, "trade_date", "date_trunc('week', trade_date)::DATE AS week_start"
    ),
    "week_start",
)

ONE_STEP_CHANGES = f"""
    SELECT symbol, trade_date, (trade_date - lag(trade_date) OVER series)::INT AS gap_days,
        close_price - previous AS close_change, day_return, volume_lag1, lead(day_return) OVER series AS return_next,
        (lead(close_price) OVER series > close_price)::INT AS next_up
    FROM ({DAILY_MOVES}) WINDOW series AS (PARTITION BY symbol ORDER BY trade_date)"""

EMA_BY_SPAN = " UNION ALL ".join(
    f"SELECT symbol, trade_date, {span} AS span, {_ema(span)} AS ema FROM ({DAILY_MOVES})"
    for span in (10, 50, 200)
)

SMA_BY_PERIOD = " UNION ALL ".join(
    f"SELECT symbol, trade_date, {period} AS period, {_mean('close_price', period)} AS sma FROM ({DAILY_MOVES})"
    for period in (20, 50, 200)
)

RSI_BY_PERIOD = " UNION ALL ".join(
    f"""SELECT *, 100 * avg_gain / nullif(avg_gain + avg_loss, 0) AS rsi FROM (
        SELECT symbol, trade_date, {period} AS period, {_mean("gain", period)} AS avg_gain,
            {_mean("loss", period)} AS avg_loss
        FROM ({DAILY_MOVES}))""" for period in (7, 14, 28)
)

ATR_BY_PERIOD = " UNION ALL ".join(
    f"""SELECT symbol, trade_date, {period} AS period, true_range, {_mean("true_range", period)} AS atr
    FROM ({DAILY_MOVES})"""
    for period in (7, 14, 28)
)
