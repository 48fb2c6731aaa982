"""Tests for parsing vendor JSON responses. All responses are synthetic."""

import json
from datetime import date, datetime, timezone

import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_same_rows, run_duckdb_sql
from tickertone.jobs.inputs import read_downloads
from tickertone.operators.prices import extract_downloaded_bars, find_rejected_downloads
from tickertone.operators.vendor_json import parse_responses
from tickertone.plans.prices_sql import DOWNLOADED_BARS
from tickertone.schemas import OHLCV
from tickertone.sources.csv_files import write_csv
from tickertone.sources.tables import create_local_dataframe

RESPONSE_SCHEMA = {
    "download_id": "bigint",
    "symbol": "string",
    "start_date": "date",
    "end_date": "date",
    "received_at": "timestamp",
    "body": "string",
}


def seconds(day):
    return day and (day - date(1970, 1, 1)).days * 86_400 + 50_000


def map_cells_by_name(names, cells):
    padded = [*(cells or []), *[None] * len(names)]
    return {name: padded[names.index(name)] for name in names if name is not None}


def as_table(names, days, rows):
    index = [day and 1000 * seconds(day) for day in days]
    columns = [[name, "T"] if i % 2 else name for i, name in enumerate(names)]
    return {"columns": columns, "index": index, "data": rows}


def as_records(names, days, rows):
    wrapped = (
        {
            name: {"raw": cell, "fmt": "-"}
            for name, cell in map_cells_by_name(names, cells).items()
        }
        for cells in rows
    )
    records = [{"date": str(day), **cells} for day, cells in zip(days, wrapped)]
    return {"bars": [map_cells_by_name(names, []), *records]}


def as_series(names, days, rows):
    series = {
        name: [repr(map_cells_by_name(names, cells)[name]) for cells in rows]
        for name in map_cells_by_name(names, [])
    }
    return {
        "result": [
            {"currency": "EUR", "timestamp": list(map(seconds, days)), **series}
        ],
        "error": None,
    }


def create_responses_df(spark, *bodies):
    time_fields = (
        date(2023, 1, 1),
        date(2024, 1, 1),
        datetime(2024, 1, 1, tzinfo=timezone.utc),
    )
    return create_local_dataframe(
        spark,
        [
            (download_id, "A", *time_fields, body)
            for download_id, body in enumerate(bodies)
        ],
        RESPONSE_SCHEMA,
    )


@pytest.mark.parametrize("shape", [as_table, as_records, as_series])
def test_each_json_layout_yields_same_bars_and_rejects_as_flat_downloads(
    spark, odd, odd_dir, tmp_path, shape
):
    rows = []
    for download in pq.read_table(f"{odd_dir}/price_downloads.parquet").to_pylist():
        names = [
            heading and heading["field_name"] for heading in download["headings"] or []
        ]
        days, cells = (
            [bar and bar[field] for bar in download["bars"] or []]
            for field in ("trade_date", "cells")
        )
        body = (
            json.dumps(shape(names, days, cells))
            .replace("-Infinity", "-1e999")
            .replace("Infinity", '"Infinity"')
        )
        rows.append(
            [
                download.get(name, body.replace("NaN", '"NaN"'))
                for name in RESPONSE_SCHEMA
            ]
        )
    write_csv(create_local_dataframe(spark, rows, RESPONSE_SCHEMA), str(tmp_path))

    parsed_df = read_downloads(spark, str(tmp_path))
    assert_same_rows(
        extract_downloaded_bars(parsed_df).drop("received_at"),
        run_duckdb_sql(DOWNLOADED_BARS, odd_dir),
        tolerance=0,
    )
    assert_same_rows(
        find_rejected_downloads(parsed_df),
        find_rejected_downloads(odd("price_downloads")),
    )


def test_parses_mixed_fields_and_types_in_one_response(spark):
    records = [
        {
            "Date": "2023-03-01T16:00:00+01:00",
            "Open": 1,
            "High": "2.5",
            "Low": {"A": 0.5},
            "Volume": 1.25e3,
        },
        {
            "timestamp": seconds(date(2023, 3, 2)),
            "Close": 0.1 + 0.2,
            "Open": True,
            "High": [1],
            "Low": "n/a",
        },
        {"Date": "soon", "Close": 9},
        {"Date": 1e300, "Close": 9},
        7,
        None,
    ]
    bars = extract_downloaded_bars(
        parse_responses(create_responses_df(spark, json.dumps(records)))
    ).select("trade_date", *OHLCV)
    assert sorted(bars.collect()) == [
        (date(2023, 3, 1), 1.0, 2.5, 0.5, None, 1250),
        (date(2023, 3, 2), None, None, None, 0.1 + 0.2, None),
    ]


def test_supports_custom_json_path_and_field_mapping(spark):
    body = json.dumps(
        {
            "quotes": {
                "daily": {
                    "date": ["2023-03-01"],
                    **{name: [ord(name)] for name in "ohlcv"},
                }
            }
        }
    )
    field_mapping = dict(zip("ohlcv", ("Open", "High", "Low", "Close", "Volume")))
    bars = extract_downloaded_bars(
        parse_responses(
            create_responses_df(spark, body), ["$.quotes.daily"], field_mapping
        )
    )
    assert bars.select(*OHLCV).collect() == [tuple(map(ord, "ohlcv"))]
    assert bars._jdf.queryExecution().optimizedPlan().toString().count("parseJson") <= 1


def test_invalid_responses_are_rejected_without_raising(spark):
    bodies = [
        None,
        "",
        "<html>Too many requests</html>",
        '{"cut": [',
        "null",
        "3",
        "[]",
        '{"error": "unknown symbol"}',
    ]
    parsed_df = parse_responses(
        create_responses_df(spark, *bodies, '{"columns": 5, "index": {}, "data": "x"}')
    )
    assert (
        extract_downloaded_bars(parsed_df).count() == 0
        and find_rejected_downloads(parsed_df).count() == len(bodies) + 1
    )
