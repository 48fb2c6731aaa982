"""DuckDB SQL equivalents of the queries in ``plans.news``."""

_SLOT_COLUMNS = ", ".join(f"top{slot}" for slot in range(1, 26))
_REQUIRED_HEADERS = (
    "['Date', 'Label', " + ", ".join(f"'Top{slot}'" for slot in range(1, 26)) + "]"
)
_WHITESPACE_PATTERN = r"[\pZ\t-\r\x1c-\x1f\x85]+"


def with_clean_headline(source_sql: str) -> str:
    """Return SQL that replaces the ``raw`` column with a cleaned ``headline`` column."""
    return f"""
    SELECT * EXCLUDE (raw, stripped),
        CASE WHEN left(stripped, 2) IN ('b"', 'b''') AND right(stripped, 1) = stripped[2]
            THEN substr(stripped, 3, greatest(length(stripped) - 3, 0)) ELSE stripped END AS headline
    FROM (
        SELECT *, CASE
            WHEN raw IS NULL OR raw IN ('NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None',
                'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN ''
            ELSE regexp_replace(regexp_replace(raw, '^{_WHITESPACE_PATTERN}', ''), '{_WHITESPACE_PATTERN}$', '') END AS stripped
        FROM ({source_sql})
    )"""


HEADLINES = with_clean_headline(f"""
    SELECT row_id, unnest(range(1, 26))::INT AS slot, symbol, news_date, label, unnest([{_SLOT_COLUMNS}]) AS raw
    FROM news_days""")

FEED_HEADLINES = with_clean_headline(
    "SELECT DISTINCT * RENAME (headline AS raw) FROM headline_feed"
)

_PARSED_FILES = rf"""
    SELECT file_id, symbol, coalesce(lines[1], []) AS header, lines[2:] AS records,
        list_filter({_REQUIRED_HEADERS}, lambda name: NOT list_contains(coalesce(lines[1], []), name)) AS missing
    FROM (
        SELECT file_id, symbol, list_transform(
            list_filter(
                regexp_extract_all(regexp_replace(csv_text, '^\x{{FEFF}}', ''), '(?:"[^"]*"|[^"\n])+\n?'),
                lambda line: line <> chr(13) || chr(10)),
            lambda line: list_transform(
                regexp_extract_all(regexp_replace(line, '\r?\n$', '') || ',', '((?:"[^"]*"|[^",])*),', 1),
                lambda cell: CASE WHEN cell[1] = '"' THEN replace(cell[2:-2], '""', '"') ELSE cell END)) AS lines
        FROM news_files
    )"""

_FILE_RECORDS = f"""
    SELECT *, CASE WHEN len(cells) > len(header) THEN 'too_long'
        WHEN day_text = strftime(try_cast(day_text AS DATE), '%Y-%m-%d') AND day_text SIMILAR TO '[0-9]{{4}}-.*'
            AND day_text >= '0001' THEN 'accepted'
        ELSE 'bad_date' END AS verdict
    FROM (
        SELECT *, cells[list_position(header, 'Date')] AS day_text
        FROM (
            SELECT file_id, symbol, header, unnest(records) AS cells, generate_subscripts(records, 1)::INT AS record_no
            FROM ({_PARSED_FILES}) WHERE missing = []
        )
    )"""

FILE_HEADLINES = with_clean_headline(
    f"""
    SELECT file_id, record_no, slot::INT AS slot, symbol, try_cast(day_text AS DATE) AS news_date,
        CASE cells[list_position(header, 'Label')] WHEN '0' THEN 0 WHEN '1' THEN 1 END AS label,
        cells[list_position(header, 'Top' || slot)] AS raw
    FROM (SELECT *, unnest(range(1, 26)) AS slot FROM ({_FILE_RECORDS}) WHERE verdict = 'accepted')"""
)

FILE_REPORT = f"""
    SELECT file_id, symbol, missing = [] AS file_ok, coalesce(array_to_string(missing, ','), '') AS missing_columns,
        len(records) AS records,
        CASE WHEN file_ok THEN coalesce(long_count, 0) END AS too_long,
        CASE WHEN file_ok THEN coalesce(undated_count, 0) END AS bad_date,
        CASE WHEN file_ok THEN coalesce(good_count, 0) END AS accepted
    FROM ({_PARSED_FILES}) LEFT JOIN (
        SELECT file_id, count(*) FILTER (verdict = 'too_long') AS long_count,
            count(*) FILTER (verdict = 'bad_date') AS undated_count,
            count(*) FILTER (verdict = 'accepted') AS good_count
        FROM ({_FILE_RECORDS}) GROUP BY ALL
    ) USING (file_id)"""

WIDE_NEWS = f"""
    SELECT symbol, news_date, headline_count, {", ".join(f"texts[{slot}] AS top{slot}" for slot in range(1, 26))}
    FROM (
        SELECT symbol, timezone('UTC', published_at)::DATE AS news_date, count(*) AS headline_count,
            list(headline ORDER BY votes DESC NULLS LAST, headline_id) AS texts
        FROM (SELECT DISTINCT * FROM headline_feed)
        WHERE symbol IS NOT NULL AND published_at IS NOT NULL AND headline IS NOT NULL
        GROUP BY ALL
    )"""
