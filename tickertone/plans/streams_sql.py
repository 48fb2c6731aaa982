"""DuckDB SQL for the stored outputs of ``plans.streams`` that have no equivalent batch query."""

from tickertone.plans.evaluation_sql import CURRENT_PREDICTIONS
from tickertone.plans.indicators_sql import DAILY_INDICATORS
from tickertone.plans.prices_sql import LATEST_INTRADAY_BARS, resample_sql
from tickertone.plans.scoring_sql import SCORED_ROWS, with_predictions
from tickertone.plans.sentiment_sql import (
    ATTRIBUTED_FEED,
    DAILY_SENTIMENT,
    MEAN_SCORES,
    SCORED_FEED,
)
from tickertone.schemas import FEATURES

_IS_LATE = "received_at > published_at + INTERVAL 2 HOURS"
_ON_TIME_HEADLINES = f"SELECT * FROM ({ATTRIBUTED_FEED}) WHERE NOT {_IS_LATE}"

STORED_HEADLINES = f"""
    SELECT headline_id, symbol, published_at, headline, pos, neg, neu, {_IS_LATE} AS is_late FROM ({SCORED_FEED})"""

SLIDING_SENTIMENT = f"""
    SELECT symbol, to_timestamp((floor(epoch(published_at) / 21600) - steps_back) * 21600) AS window_start,
        count(*) AS headline_count, {MEAN_SCORES}
    FROM (SELECT *, unnest(range(4)) AS steps_back FROM ({_ON_TIME_HEADLINES}))
    GROUP BY ALL"""

NEWS_BURSTS = f"""
    SELECT symbol, min(published_at) AS burst_start, max(published_at) AS burst_end, count(*) AS headline_count, {MEAN_SCORES}
    FROM (
        SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY symbol ORDER BY published_at) AS burst_no
        FROM (
            SELECT *, published_at - INTERVAL 30 MINUTES > lag(published_at) OVER (
                PARTITION BY symbol ORDER BY published_at) AS after_pause
            FROM ({_ON_TIME_HEADLINES})
        )
    )
    GROUP BY symbol, burst_no HAVING count(*) >= 5"""

BARS_BY_DAY = resample_sql(
    LATEST_INTRADAY_BARS, "bar_time", "timezone('UTC', bar_time)::DATE AS trade_date"
)

LATEST_SIGNALS = f"""
    SELECT symbol, row_id, trade_date, pred_prob, pred_label, count(*) OVER (PARTITION BY symbol) AS scored_rows,
        count(*) FILTER (pred_label = 1) OVER (PARTITION BY symbol) AS up_rows
    FROM ({SCORED_ROWS})
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC, row_id DESC) = 1"""

_LIVE_FEATURES = f"""
    SELECT * REPLACE ({", ".join(f"round({name}, 8) AS {name}" for name in FEATURES)})
    FROM ({DAILY_INDICATORS})
    JOIN (SELECT * RENAME (news_date AS trade_date) FROM ({DAILY_SENTIMENT})) USING (symbol, trade_date)"""

LIVE_SIGNALS = f"""
    SELECT symbol, trade_date, headline_count, label, close_price, pred_prob, pred_label
    FROM ({with_predictions(_LIVE_FEATURES, "symbol, trade_date")})"""

WEEKLY_ACCURACY = f"""
    SELECT model_name, date_trunc('week', trade_date)::DATE AS week_start, count(*) AS row_count,
        count(*) FILTER (pred_label = 1) AS up_calls, avg(pred_prob) AS mean_prob,
        count(*) FILTER (label IN (0, 1)) AS labelled_count, count(*) FILTER (label = pred_label) AS right_count,
        right_count / nullif(labelled_count, 0) AS accuracy
    FROM ({CURRENT_PREDICTIONS}) GROUP BY 1, 2"""
