"""DuckDB SQL equivalents of the queries in ``plans.prices``."""

OHLCV = "open_price, high_price, low_price, close_price, volume"


def nullify_non_finite(*columns: str) -> str:
    """Build a select list that replaces non-finite values in the given columns with nulls."""
    return ", ".join(
        f"CASE WHEN isfinite({name}) THEN {name} END AS {name}" for name in columns
    )


_FINITE_PRICES = nullify_non_finite(
    "open_price", "high_price", "low_price", "close_price"
)

DELIVERED_BARS = f"SELECT * REPLACE ({_FINITE_PRICES}) FROM price_bars"

_LATEST_BARS = f"""
    SELECT * FROM ({DELIVERED_BARS})
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY bar_id DESC) = 1"""

DAILY_BARS = f"SELECT symbol, trade_date, {OHLCV} FROM ({_LATEST_BARS})"

LATEST_INTRADAY_BARS = f"""
    SELECT symbol, bar_time, {_FINITE_PRICES}, volume FROM intraday_bars
    QUALIFY row_number() OVER (PARTITION BY symbol, bar_time ORDER BY bar_id DESC) = 1"""

BARS_IN_RANGE = f"SELECT * FROM ({DAILY_BARS}) WHERE trade_date >= DATE '2023-04-03' AND trade_date < DATE '2023-12-01'"

BARS_IN_NEWS_SPAN = f"""
    SELECT symbol, trade_date, news_start, news_end, {OHLCV}
    FROM ({DAILY_BARS})
    JOIN (SELECT symbol, min(news_date) AS news_start, max(news_date) AS news_end FROM news_days GROUP BY ALL)
        USING (symbol)
    WHERE trade_date BETWEEN news_start AND news_end"""

BAR_REVISIONS = f"""
    WITH earlier AS (
        SELECT symbol, trade_date, {OHLCV} FROM ({DELIVERED_BARS}) WHERE received_at < '2023-12-01 00:00:00+00'
        QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY bar_id DESC) = 1
    )
    SELECT changed.symbol, changed.trade_date, IF(earlier.symbol IS NULL, 'added', 'revised') AS bar_change,
        changed.* EXCLUDE (symbol, trade_date),
        earlier.open_price AS old_open_price, earlier.high_price AS old_high_price, earlier.low_price AS old_low_price,
        earlier.close_price AS old_close_price, earlier.volume AS old_volume
    FROM ({DAILY_BARS} EXCEPT SELECT * FROM earlier) AS changed LEFT JOIN earlier USING (symbol, trade_date)"""

DOWNLOAD_REQUESTS = """
    SELECT symbol, min(news_date)::VARCHAR AS start_date, (max(news_date) + 1)::VARCHAR AS end_date
    FROM news_days WHERE news_date IS NOT NULL GROUP BY ALL"""

DOWNLOADED_BARS = f"""
    SELECT download_id, trade_date, symbol, {_FINITE_PRICES}, try_cast(trunc(volume) AS BIGINT) AS volume
    FROM (
        SELECT download_id, bar.trade_date, symbol, place,
            bar.cells[list_position(fields, 'Open')] AS open_price,
            bar.cells[list_position(fields, 'High')] AS high_price,
            bar.cells[list_position(fields, 'Low')] AS low_price,
            bar.cells[list_position(fields, 'Close')] AS close_price,
            bar.cells[list_position(fields, 'Volume')] AS volume
        FROM (
            SELECT download_id, symbol, start_date, end_date,
                list_transform(headings, lambda h: h.field_name) AS fields,
                unnest(bars) AS bar, generate_subscripts(bars, 1) AS place
            FROM price_downloads
        )
        WHERE list_has_all(fields, ['Open', 'High', 'Low', 'Close', 'Volume'])
            AND bar.trade_date >= start_date AND bar.trade_date < end_date
    )
    QUALIFY row_number() OVER (PARTITION BY download_id, trade_date ORDER BY place DESC) = 1"""

MERGED_BARS = f"""
    SELECT * FROM (
        SELECT symbol, trade_date, {OHLCV}, received_at, NULL::BIGINT AS download_id FROM ({_LATEST_BARS})
        UNION ALL
        SELECT symbol, trade_date, {OHLCV}, received_at, download_id
        FROM ({DOWNLOADED_BARS}) JOIN (SELECT download_id, received_at FROM price_downloads) USING (download_id)
    )
    QUALIFY row_number() OVER (
        PARTITION BY symbol, trade_date ORDER BY received_at DESC, download_id DESC NULLS FIRST) = 1"""

BAR_QUALITY_ISSUES = f"""
    SELECT * FROM (
        SELECT bar_id, unnest([
            CASE WHEN bar_id < last_bar_id THEN 'superseded' END,
            CASE WHEN open_price IS NULL OR high_price IS NULL OR low_price IS NULL OR close_price IS NULL
                OR volume IS NULL THEN 'missing_value' END,
            CASE WHEN open_price <= 0 OR high_price <= 0 OR low_price <= 0 OR close_price <= 0
                THEN 'non_positive_price' END,
            CASE WHEN high_price < low_price THEN 'high_below_low' END,
            CASE WHEN open_price > high_price OR open_price < low_price OR close_price > high_price
                OR close_price < low_price THEN 'outside_range' END,
            CASE WHEN volume < 0 THEN 'negative_volume' END
        ]) AS reason, symbol, trade_date
        FROM (SELECT *, max(bar_id) OVER (PARTITION BY symbol, trade_date) AS last_bar_id FROM ({DELIVERED_BARS}))
    )
    WHERE reason IS NOT NULL"""

TRADING_DAY_GAPS = """
    SELECT symbol, min(day) AS gap_start, max(day) AS gap_end, count(*) AS missing_days
    FROM (
        SELECT symbol, trade_date, lead(trade_date) OVER (PARTITION BY symbol ORDER BY trade_date) AS next_date
        FROM (SELECT DISTINCT symbol, trade_date FROM price_bars)
    )
    JOIN (SELECT DISTINCT trade_date AS day FROM price_bars) ON day > trade_date AND day < next_date
    GROUP BY symbol, trade_date"""


def resample_sql(bars_sql: str, time_col: str, period_expr: str) -> str:
    """Return SQL that resamples to one bar per symbol and period. ``period_expr`` should include an alias."""
    return f"""
    SELECT symbol, {period_expr}, count(*) AS bar_count,
        first(open_price ORDER BY {time_col}) FILTER (open_price IS NOT NULL) AS open_price,
        max(high_price) AS high_price, min(low_price) AS low_price,
        last(close_price ORDER BY {time_col}) FILTER (close_price IS NOT NULL) AS close_price, sum(volume)::BIGINT AS volume
    FROM ({bars_sql}) GROUP BY 1, 2"""
