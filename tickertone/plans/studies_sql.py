"""DuckDB SQL equivalents of the queries in ``plans.studies``."""

from tickertone.plans.features_sql import FINITE_FEATURE_ROWS
from tickertone.plans.indicators_sql import DAILY_MOVES, ONE_STEP_CHANGES
from tickertone.plans.prices_sql import LATEST_INTRADAY_BARS
from tickertone.plans.sentiment_sql import (
    ATTRIBUTED_FEED,
    DAILY_SENTIMENT,
    FILLED_SLOT_SENTIMENT,
)
from tickertone.schemas import FEATURES


def _unpivot_features_sql(*columns: str) -> str:
    return f"""
    SELECT row_id, trade_date, label, unnest({list(columns)}) AS feature, unnest([{", ".join(columns)}]) AS value
    FROM ({FINITE_FEATURE_ROWS})"""


FEATURE_PROFILE = f"""
    SELECT CASE label WHEN 0 THEN 'down' WHEN 1 THEN 'up' ELSE 'unlabelled' END AS class_name, feature,
        count(value) AS value_count, count(*) - count(value) AS missing_count, min(value) AS min_value,
        max(value) AS max_value, avg(value) AS mean_value, stddev_samp(value) AS std_value
    FROM ({_unpivot_features_sql(*FEATURES)}) GROUP BY ALL"""

FEATURE_CORRELATIONS = f"""
    WITH cells AS MATERIALIZED ({_unpivot_features_sql("label", *FEATURES)})
    SELECT a.feature AS column_a, b.feature AS column_b, count(a.value + b.value) AS pair_count,
        nullif(corr(a.value, b.value), 'NaN') AS correlation
    FROM cells AS a JOIN cells AS b ON a.row_id = b.row_id AND a.feature < b.feature
    GROUP BY ALL"""

FEATURE_DRIFT = f"""
    WITH cells AS MATERIALIZED (
        SELECT feature, value,
            CASE WHEN day_no > days // 2 THEN date_trunc('month', trade_date)::DATE END AS month_start
        FROM ({_unpivot_features_sql(*FEATURES)})
        JOIN (
            SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS day_no, count(*) OVER () AS days
            FROM (SELECT DISTINCT trade_date FROM feature_rows)
        ) USING (trade_date)
        WHERE value IS NOT NULL
    ),
    edges AS (
        SELECT feature, list_transform(range(1, 10), lambda k: sorted[(k * len(sorted) + 9) // 10]) AS edges
        FROM (SELECT feature, list(value ORDER BY value) AS sorted FROM cells WHERE month_start IS NULL GROUP BY ALL)
    ),
    shares AS (
        SELECT feature, month_start, value_count, unnest(range(10)) AS bin_no,
            unnest(list_transform(range(10), lambda bin: (coalesce(bins[bin], 0) + 0.5) / (value_count + 5))) AS share
        FROM (
            SELECT feature, month_start, count(*) AS value_count,
                histogram(len(list_filter(edges, lambda edge: edge < value))) AS bins
            FROM cells JOIN edges USING (feature) GROUP BY ALL
        )
    )
    SELECT feature, later.month_start, later.value_count,
        sum((later.share - base.share) * ln(later.share / base.share)) AS psi
    FROM shares AS later JOIN shares AS base USING (feature, bin_no)
    WHERE later.month_start IS NOT NULL AND base.month_start IS NULL
    GROUP BY ALL"""

LEAD_LAG_CORRELATIONS = f"""
    WITH bars AS MATERIALIZED ({DAILY_MOVES})
    SELECT days.symbol, (other.bar_no - own.bar_no)::INT AS bar_offset, count(*) AS pair_count,
        nullif(corr(pos_avg - neg_avg, other.day_return), 'NaN') AS correlation
    FROM ({DAILY_SENTIMENT}) AS days
    JOIN bars AS own ON own.symbol = days.symbol AND own.trade_date = news_date
    JOIN bars AS other ON other.symbol = own.symbol AND other.bar_no BETWEEN own.bar_no - 5 AND own.bar_no + 5
    WHERE other.day_return IS NOT NULL
    GROUP BY ALL HAVING count(*) >= 10"""

QUINTILE_RETURNS = f"""
    SELECT year(trade_date)::INT AS trade_year, (5 * (place - 1) // members + 1)::INT AS quintile,
        count(*) AS row_count, avg(return_next) AS mean_return_next, avg((return_next > 0)::INT) AS up_share
    FROM (
        SELECT *, row_number() OVER (PARTITION BY trade_date ORDER BY pos_avg - neg_avg, symbol) AS place,
            count(*) OVER (PARTITION BY trade_date) AS members
        FROM (
            SELECT *, lead(day_return) OVER (PARTITION BY symbol ORDER BY trade_date) AS return_next
            FROM (FROM ({FINITE_FEATURE_ROWS}) QUALIFY row_id = max(row_id) OVER (PARTITION BY symbol, trade_date))
        )
        WHERE pos_avg - neg_avg IS NOT NULL AND return_next IS NOT NULL
    )
    WHERE members >= 5
    GROUP BY ALL"""

PRICE_REACTIONS = f"""
    WITH bars AS MATERIALIZED (SELECT * FROM ({LATEST_INTRADAY_BARS}) WHERE close_price > 0)
    SELECT headline_id, news.symbol, published_at, pos, neg,
        CASE WHEN earlier.bar_time >= published_at - INTERVAL 96 HOURS THEN earlier.bar_time END AS before_time,
        CASE WHEN before_time IS NOT NULL THEN earlier.close_price END AS before_price,
        CASE WHEN later.bar_time <= published_at + INTERVAL 96 HOURS THEN later.bar_time END AS after_time,
        CASE WHEN after_time IS NOT NULL THEN later.close_price END AS after_price,
        after_price / before_price - 1 AS reaction
    FROM ({ATTRIBUTED_FEED}) AS news
    ASOF LEFT JOIN bars AS earlier ON news.symbol = earlier.symbol AND published_at > earlier.bar_time
    ASOF LEFT JOIN bars AS later ON news.symbol = later.symbol AND published_at + INTERVAL 1 HOUR <= later.bar_time"""

ABNORMAL_RETURNS = f"""
    WITH returns AS MATERIALIZED (
        SELECT symbol, trade_date, day_return FROM ({ONE_STEP_CHANGES}) WHERE day_return IS NOT NULL
    ),
    series AS MATERIALIZED (
        SELECT own.symbol, trade_date, own.day_return, market.day_return AS market_return,
            row_number() OVER (PARTITION BY own.symbol ORDER BY trade_date) AS row_no
        FROM returns AS own JOIN returns AS market USING (trade_date)
        WHERE own.symbol <> '^QZMX' AND market.symbol = '^QZMX'
    ),
    around AS MATERIALIZED (
        SELECT symbol, news_date AS event_date, net_sentiment, row_no - event_no AS place, day_return, market_return
        FROM (
            SELECT symbol, news_date, round(pos_avg - neg_avg, 8) AS net_sentiment, row_no AS event_no
            FROM ({FILLED_SLOT_SENTIMENT}) JOIN series USING (symbol)
            WHERE news_date = trade_date AND abs(net_sentiment) >= 0.5
        )
        JOIN series USING (symbol) WHERE place BETWEEN -125 AND 5
    ),
    lines AS (
        SELECT symbol, event_date, count(*) AS baseline_rows, regr_intercept(day_return, market_return) AS alpha,
            regr_slope(day_return, market_return) AS beta
        FROM around WHERE place <= -6 GROUP BY ALL HAVING count(*) >= 20 AND count(DISTINCT market_return) > 1
    )
    SELECT symbol, event_date, net_sentiment, baseline_rows, alpha, beta,
        sum(abnormal) FILTER (place BETWEEN -5 AND -1) AS abnormal_before,
        sum(abnormal) FILTER (place = 0) AS abnormal_day, sum(abnormal) FILTER (place > 0) AS abnormal_after
    FROM (SELECT *, day_return - alpha - beta * market_return AS abnormal FROM around NATURAL JOIN lines)
    GROUP BY ALL HAVING max(place) = 5"""
