"""DuckDB reference queries for ``plans.features``."""

from tickertone.plans.indicators_sql import (
    HAS_ALL_INDICATORS,
    DAILY_INDICATORS,
    ONE_STEP_CHANGES,
    latest_indicators_sql,
    with_indicators,
)
from tickertone.plans.prices_sql import (
    BARS_IN_NEWS_SPAN,
    DELIVERED_BARS,
    OHLCV,
    nullify_non_finite,
)
from tickertone.plans.sentiment_sql import DAILY_SENTIMENT, FILLED_SLOT_SENTIMENT
from tickertone.schemas import FEATURES, PRICES

_VALUE_COLUMNS = f"pos_avg, neu_avg, neg_avg, {OHLCV}, day_return, ema_10, sma_20, rsi_14, atr_14, volume_lag1"

FINITE_FEATURE_ROWS = (
    f"SELECT * REPLACE ({nullify_non_finite(*FEATURES, *PRICES)}) FROM feature_rows"
)

FEATURE_TABLE = f"""
    SELECT symbol, trade_date, label, {_VALUE_COLUMNS}
    FROM (SELECT * RENAME (news_date AS trade_date) FROM ({DAILY_SENTIMENT}))
    JOIN ({with_indicators(BARS_IN_NEWS_SPAN)}) USING (symbol, trade_date)
    WHERE {HAS_ALL_INDICATORS}"""

MARKET_FEATURES = f"""
    SELECT symbol, trade_date, next_up AS label, {_VALUE_COLUMNS}
    FROM ({DAILY_INDICATORS})
    JOIN (SELECT symbol, trade_date, next_up FROM ({ONE_STEP_CHANGES})) USING (symbol, trade_date)
    JOIN (SELECT * EXCLUDE (symbol) FROM ({DAILY_SENTIMENT}) WHERE symbol = '^QZMX') ON news_date = trade_date"""


def _keys_received_before_sql(cutoff_date: str) -> str:
    return f"""
    WITH early_news AS (SELECT * FROM news_days WHERE received_at < TIMESTAMPTZ '{cutoff_date} 00:00:00+00'),
    early_bars AS (SELECT * FROM price_bars WHERE received_at < TIMESTAMPTZ '{cutoff_date} 00:00:00+00')
    SELECT * FROM (
        WITH news_days AS (FROM early_news), price_bars AS (FROM early_bars)
        SELECT symbol, trade_date, true AS present FROM ({FEATURE_TABLE})
    )"""


REFRESHED_FEATURES = f"""
    SELECT features.*, CASE WHEN october.present THEN 1 WHEN december.present THEN 2 ELSE 3 END AS first_load
    FROM ({FEATURE_TABLE}) AS features
    LEFT JOIN ({_keys_received_before_sql("2023-10-01")}) AS october USING (symbol, trade_date)
    LEFT JOIN ({_keys_received_before_sql("2023-12-01")}) AS december USING (symbol, trade_date)"""

DUPLICATE_KEYS = f"""
    SELECT *, count(*) OVER (PARTITION BY symbol, key_date) = 2 AS has_match
    FROM (
        SELECT 'news' AS side, symbol, news_date AS key_date, count(*) AS row_count, count(DISTINCT [label]) AS variants
        FROM news_days WHERE news_date IS NOT NULL GROUP BY ALL
        UNION ALL
        SELECT 'prices', symbol, trade_date, count(*), count(DISTINCT ({OHLCV})) FROM ({DELIVERED_BARS}) GROUP BY ALL
    )
    QUALIFY row_count > 1"""

NEWS_DAY_ATTRITION = f"""
    SELECT symbol, count(*) FILTER (trade_date IS NULL) AS undated_rows, count(DISTINCT trade_date) AS news_dates,
        count(DISTINCT trade_date) FILTER (bar_no IS NULL) AS no_bar,
        count(DISTINCT trade_date) FILTER (bar_no <= 19) AS warm_up,
        count(DISTINCT trade_date) FILTER (bar_no > 19 AND NOT complete) AS missing_indicator,
        count(DISTINCT trade_date) FILTER (complete) AS kept
    FROM (SELECT symbol, news_date AS trade_date FROM news_days)
    LEFT JOIN (
        SELECT symbol, trade_date, row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS bar_no,
            {HAS_ALL_INDICATORS} AS complete
        FROM ({with_indicators(BARS_IN_NEWS_SPAN)})
    ) USING (symbol, trade_date)
    GROUP BY symbol"""

LABEL_ALIGNMENT = f"""
    SELECT symbol, count(*) AS compared_days, count(*) FILTER (label = next_up) AS next_day_matches,
        count(*) FILTER (label = (close_change > 0)::INT) AS same_day_matches,
        same_day_matches > next_day_matches AS leak_suspected
    FROM (SELECT symbol, news_date AS trade_date, first(label ORDER BY row_id) AS label FROM news_days GROUP BY ALL)
    JOIN ({ONE_STEP_CHANGES}) USING (symbol, trade_date)
    WHERE label IN (0, 1) AND next_up IS NOT NULL AND close_change IS NOT NULL
    GROUP BY symbol"""

RECORD_POSITIONS = """
    SELECT row_id, symbol, trade_date, row_number() OVER (ORDER BY symbol, trade_date, row_id) AS record_no
    FROM feature_rows"""

FEATURE_VARIANTS = f"""
    SELECT slots, symbol, trade_date, label, {_VALUE_COLUMNS}
    FROM (
        SELECT 'all_slots' AS slots, * RENAME (news_date AS trade_date) FROM ({DAILY_SENTIMENT})
        UNION ALL
        SELECT 'filled_slots', * FROM ({FILLED_SLOT_SENTIMENT})
    )
    JOIN ({with_indicators(BARS_IN_NEWS_SPAN)}) USING (symbol, trade_date)
    WHERE {HAS_ALL_INDICATORS}"""

# Treat each day's point-in-time history as a separate series, keyed by a struct of symbol and as-of date.
_POINT_IN_TIME_HISTORIES = f"""
    SELECT {{'name': symbol, 'as_of': news_date}} AS symbol, trade_date, {OHLCV}
    FROM ({DELIVERED_BARS}) AS bar JOIN known_days USING (symbol)
    WHERE trade_date <= news_date AND timezone('UTC', received_at)::DATE <= news_date
    QUALIFY bar_id = max(bar_id) OVER (PARTITION BY bar.symbol, news_date, trade_date)"""

POINT_IN_TIME_FEATURES = f"""
    WITH timely_news AS (SELECT * FROM news_days WHERE timezone('UTC', received_at)::DATE <= news_date),
    known_days AS MATERIALIZED (WITH news_days AS (FROM timely_news) SELECT * FROM ({DAILY_SENTIMENT}))
    SELECT known_days.symbol, trade_date, label, headline_count, {_VALUE_COLUMNS}
    FROM ({latest_indicators_sql(_POINT_IN_TIME_HISTORIES)}) AS bar
    JOIN known_days ON bar.symbol.name = known_days.symbol AND bar.symbol.as_of = news_date
    WHERE trade_date = news_date AND {HAS_ALL_INDICATORS}"""
