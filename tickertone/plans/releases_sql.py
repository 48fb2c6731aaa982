"""DuckDB SQL equivalents of the queries in ``plans.releases``."""

from tickertone.plans.backtests_sql import FINAL_VALUES
from tickertone.plans.evaluation_sql import CURRENT_PREDICTIONS
from tickertone.plans.features_sql import FEATURE_TABLE
from tickertone.plans.indicators_sql import HAS_ALL_INDICATORS, with_indicators
from tickertone.plans.news_sql import FILE_HEADLINES, HEADLINES
from tickertone.plans.prices_sql import MERGED_BARS, OHLCV
from tickertone.plans.scoring_sql import with_rounded_predictions
from tickertone.plans.sentiment_sql import MEAN_SCORES, with_sentiment

_ALL_HEADLINES = f"""
    SELECT [0, row_id] AS place, symbol, news_date, label, headline FROM ({HEADLINES}) WHERE news_date IS NOT NULL
    UNION ALL
    SELECT [1, file_id, record_no], symbol, news_date, label, headline FROM ({FILE_HEADLINES})"""

_UPDATED_BARS = f"""
    SELECT symbol, trade_date, {OHLCV}
    FROM ({MERGED_BARS})
    JOIN (SELECT symbol, min(trade_date) AS news_start, max(trade_date) AS news_end FROM days GROUP BY ALL)
        USING (symbol)
    WHERE trade_date BETWEEN news_start AND news_end"""

_UPDATED_FEATURES = f"""
    WITH days AS MATERIALIZED (
        SELECT symbol, news_date AS trade_date, first(label ORDER BY place) AS label, count(*) AS headline_count,
            {MEAN_SCORES}
        FROM ({with_sentiment(_ALL_HEADLINES)}) GROUP BY ALL
    )
    SELECT * FROM days JOIN ({with_indicators(_UPDATED_BARS)}) USING (symbol, trade_date) WHERE {HAS_ALL_INDICATORS}"""

SIGNAL_CHANGES = f"""
    SELECT symbol, trade_date, later.label, headline_count, later.close_price,
        earlier.pred_prob AS old_prob, later.pred_prob AS new_prob,
        CASE WHEN old_prob IS NULL THEN 'added' WHEN new_prob IS NULL THEN 'withdrawn'
            WHEN earlier.pred_label <> later.pred_label THEN 'flipped' ELSE 'kept' END AS signal_change
    FROM ({with_rounded_predictions(FEATURE_TABLE)}) AS earlier
    FULL JOIN ({with_rounded_predictions(_UPDATED_FEATURES)}) AS later USING (symbol, trade_date)"""


def _release_report_sql(release_no: int, received_before: str) -> str:
    return f"""(
    WITH seen AS (SELECT * FROM prediction_rows WHERE received_at < TIMESTAMPTZ '{received_before}')
    SELECT * FROM (
        WITH prediction_rows AS (FROM seen)
        SELECT {release_no} AS release_no, model_name, symbol, count(*) AS prediction_count,
            count(*) FILTER (pred_label = 1) AS up_calls, max(row_id) AS last_row_id, strat_final, bh_final,
            {release_no} = 2 AS is_current
        FROM ({CURRENT_PREDICTIONS}) LEFT JOIN ({FINAL_VALUES}) USING (model_name, symbol)
        GROUP BY model_name, symbol, strat_final, bh_final
    ))"""


RELEASE_REPORT = " UNION ALL ".join(
    _release_report_sql(*release)
    for release in enumerate(
        ("2023-10-01 00:00:00+00", "2023-12-01 00:00:00+00", "infinity"), 1
    )
)

RELEASE_AUDIT = f"""
    WITH earlier AS (
        SELECT * FROM prediction_rows WHERE received_at < TIMESTAMPTZ '2023-12-01 00:00:00+00'
        QUALIFY row_id = max(row_id) OVER (PARTITION BY model_name, symbol, trade_date)
    ),
    days AS (
        SELECT model_name, symbol, trade_date, earlier.row_id IS NULL AS is_added, later.row_id IS NULL AS is_withdrawn,
            earlier.pred_label <> later.pred_label AS is_flipped, earlier.pred_prob <> later.pred_prob AS has_moved,
            later.pred_label NOT IN (0, 1) OR later.pred_prob NOT BETWEEN 0 AND 1 AS is_faulty
        FROM earlier FULL JOIN ({CURRENT_PREDICTIONS}) AS later USING (model_name, symbol, trade_date)
    )
    SELECT model_name, symbol, count(*) FILTER (is_added) AS added, count(*) FILTER (is_withdrawn) AS withdrawn,
        count(*) FILTER (is_flipped) AS flipped, count(*) FILTER (has_moved AND NOT is_flipped) AS rescored,
        count(*) FILTER (NOT has_moved AND NOT is_flipped) AS unchanged, count(*) FILTER (is_faulty) AS faulty,
        min(trade_date) FILTER (is_withdrawn OR is_flipped OR has_moved) AS first_restated,
        (SELECT count(*) FILTER (is_withdrawn OR is_faulty) = 0
            AND 20 * count(*) FILTER (is_flipped) <= count(*) FILTER (NOT is_added) FROM days) AS is_published
    FROM days GROUP BY model_name, symbol"""
