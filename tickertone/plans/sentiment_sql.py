"""DuckDB SQL equivalents of the queries in ``plans.sentiment``."""

from tickertone.plans.news_sql import FEED_HEADLINES, HEADLINES

MEAN_SCORES = "avg(pos) AS pos_avg, avg(neu) AS neu_avg, avg(neg) AS neg_avg"

_PROBABILITIES = """1 / (1 + exp(z[2] - z[1]) + exp(z[3] - z[1])) AS pos,
    1 / (1 + exp(z[1] - z[2]) + exp(z[3] - z[2])) AS neg, 1 / (1 + exp(z[1] - z[3]) + exp(z[2] - z[3])) AS neu"""
_TONE = "['pos', 'neg', 'neu'][list_position(z, list_max(z))]"


def _with_logits(source_sql: str) -> str:
    """Return SQL that adds the logits list ``z`` and ``token_count`` for the ``headline`` column."""
    return f"""
    WITH texts AS MATERIALIZED ({source_sql}),
    tokens AS (
        SELECT headline, lower(unnest(words)) AS token, generate_subscripts(words, 1) AS place
        FROM (SELECT DISTINCT headline, regexp_extract_all(headline, '[A-Za-z0-9]+') AS words FROM texts)
    ),
    sums AS (
        SELECT headline, count(*) AS tokens, sum(pos_weight) FILTER (place <= 512) AS p,
            sum(neg_weight) FILTER (place <= 512) AS n, sum(neu_weight) FILTER (place <= 512) AS u
        FROM tokens LEFT JOIN token_weights USING (token) GROUP BY ALL
    )
    SELECT texts.*, [coalesce(p, 0), coalesce(n, 0), 1 + coalesce(u, 0)] AS z, coalesce(tokens, 0) AS token_count
    FROM texts LEFT JOIN sums USING (headline)"""


def with_sentiment(source_sql: str) -> str:
    """Return SQL that adds sentiment probabilities for the ``headline`` column."""
    return f"SELECT * EXCLUDE (z, token_count), {_PROBABILITIES} FROM ({_with_logits(source_sql)})"


SCORED_HEADLINES = with_sentiment(HEADLINES)

SCORED_FEED = with_sentiment(FEED_HEADLINES)

ATTRIBUTED_FEED = f"SELECT * FROM ({SCORED_FEED}) WHERE symbol IS NOT NULL AND published_at IS NOT NULL"

OUTLET_SENTIMENT = f"""
    SELECT outlet, count(*) AS headline_count, {MEAN_SCORES}
    FROM ({with_sentiment("SELECT DISTINCT headline_id, outlet, coalesce(headline, '') AS headline FROM headline_feed")})
    GROUP BY outlet"""

SCORED_DOCUMENTS = f"""
    SELECT doc_id, least(token_count, 512)::INT AS tokens_used, token_count > 512 AS truncated, {_PROBABILITIES}
    FROM ({_with_logits("SELECT doc_id, coalesce(text, '') AS headline FROM documents")})"""


def _daily_sentiment_sql(condition: str) -> str:
    return f"""
    SELECT symbol, news_date, first(label ORDER BY row_id) AS label, count(*) AS headline_count, {MEAN_SCORES}
    FROM ({SCORED_HEADLINES}) WHERE news_date IS NOT NULL AND {condition} GROUP BY ALL"""


DAILY_SENTIMENT = _daily_sentiment_sql("true")

FILLED_SLOT_SENTIMENT = _daily_sentiment_sql("headline <> ''")

ROLLING_SENTIMENT = f"""
    WITH days AS MATERIALIZED ({DAILY_SENTIMENT})
    SELECT day.symbol, day.news_date, window_days, count(*) AS day_count,
        avg(past.pos_avg) AS pos_avg, avg(past.neu_avg) AS neu_avg, avg(past.neg_avg) AS neg_avg
    FROM (SELECT symbol, news_date, unnest([7, 30]) AS window_days FROM days) AS day
    JOIN days AS past
        ON past.symbol = day.symbol AND past.news_date BETWEEN day.news_date - (window_days - 1) AND day.news_date
    GROUP BY ALL"""

SENTIMENT_AT_CLOSE = f"""
    SELECT news.symbol, trade_date, count(*) AS headline_count,
        count(*) FILTER (timezone('UTC', published_at)::DATE < trade_date) AS carried_count, {MEAN_SCORES}
    FROM (SELECT *, timezone('UTC', greatest(published_at, received_at)) AS known_at FROM ({ATTRIBUTED_FEED})) AS news
    ASOF JOIN (SELECT DISTINCT symbol, trade_date, trade_date + TIME '16:00' AS closes_at FROM price_bars) AS closes
        ON news.symbol = closes.symbol AND known_at <= closes_at
    GROUP BY ALL"""

TOP_HEADLINES_BY_SENTIMENT = f"""
    SELECT symbol, month_start, side,
        row_number() OVER (PARTITION BY symbol, month_start, side ORDER BY abs(margin) DESC, headline_id)::INT AS place,
        headline_id, headline, margin
    FROM (
        SELECT *, date_trunc('month', timezone('UTC', published_at))::DATE AS month_start, z[1] - z[2] AS margin,
            CASE WHEN margin > 0 THEN 'pos' ELSE 'neg' END AS side
        FROM ({_with_logits(FEED_HEADLINES)}) WHERE symbol IS NOT NULL AND published_at IS NOT NULL AND margin <> 0
    )
    QUALIFY place <= 3"""

SCORE_STORE = f"""
    SELECT headline, pos, neg, neu,
        CASE WHEN min(received_at) < TIMESTAMPTZ '2023-10-01 00:00:00+00' THEN 1 ELSE 2 END AS scored_in_run,
        count(*) AS uses
    FROM ({SCORED_FEED}) GROUP BY ALL"""

EXTERNAL_SCORES = f"""
    SELECT headline_id, scorer, score_id, {_PROBABILITIES}, {_TONE} AS tone
    FROM (SELECT *, logits AS z FROM headline_logits)
    WHERE len(z) = 3 AND isfinite(z[1]) AND isfinite(z[2]) AND isfinite(z[3])
    QUALIFY row_number() OVER (PARTITION BY headline_id, scorer ORDER BY score_id DESC) = 1"""

EXTERNAL_DAILY_SENTIMENT = f"""
    SELECT scorer, symbol, news_date, headline_count, count(*) AS scored_count, {MEAN_SCORES}
    FROM (
        SELECT *, count(*) OVER (PARTITION BY symbol, news_date) AS headline_count
        FROM (SELECT DISTINCT headline_id, symbol, timezone('UTC', published_at)::DATE AS news_date FROM headline_feed)
        WHERE symbol IS NOT NULL AND news_date IS NOT NULL
    )
    JOIN ({EXTERNAL_SCORES}) USING (headline_id)
    GROUP BY ALL"""

SCORER_AGREEMENT = f"""
    WITH matches AS MATERIALIZED (
        SELECT scorer, own.tone AS own_tone, other.tone AS outside_tone,
            (abs(own.pos - other.pos) + abs(own.neg - other.neg) + abs(own.neu - other.neu)) / 2 AS distance
        FROM (SELECT headline_id, {_PROBABILITIES}, {_TONE} AS tone FROM ({_with_logits(FEED_HEADLINES)})) AS own
        JOIN ({EXTERNAL_SCORES}) AS other USING (headline_id)
    )
    SELECT scorer, own_tone, outside_tone, count(distance) AS headline_count, avg(distance) AS mean_distance
    FROM (
        SELECT *, unnest(['pos', 'neg', 'neu']) AS outside_tone
        FROM (SELECT DISTINCT scorer, unnest(['pos', 'neg', 'neu']) AS own_tone FROM matches)
    )
    LEFT JOIN matches USING (scorer, own_tone, outside_tone)
    GROUP BY ALL"""
