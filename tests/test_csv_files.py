"""Tests for reading and writing CSV files. All file contents are synthetic."""

import codecs
import gzip
import math
from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparison import assert_same_rows
from tickertone.jobs.backtesting import backtest_file_totals
from tickertone.jobs.inputs import read_news
from tickertone.schemas import FEATURE_ROWS, NEWS_DAYS, MissingColumnsError
from tickertone.sources.csv_files import MULTI_LINE_SETTING, read_csv, write_csv
from tickertone.sources.tables import create_local_dataframe, write_table

MEAN_COLUMNS = ["row_id", "neu_avg", "neg_avg"]
MIXED_SCHEMA = {
    "text": "string",
    "number": "double",
    "whole": "bigint",
    "row_id": "bigint",
}
mixed_row_strategy = st.tuples(
    st.none() | st.text(" ,\"\\\r\n\t#aé\U0001f4c8'") | st.just("NA"),
    st.none() | st.floats(allow_nan=False, allow_infinity=False),
    st.none() | st.integers(-(2**63), 2**63 - 1),
)


@given(st.lists(mixed_row_strategy, min_size=40))
def test_round_trip_preserves_all_values(spark, tmp_path, rows):
    df = create_local_dataframe(
        spark, [(*row, row_id) for row_id, row in enumerate(rows)], MIXED_SCHEMA
    )
    path = str(tmp_path / "new" / "folder")
    assert_same_rows(write_csv(df, path), df, tolerance=0)
    assert_same_rows(
        read_csv(spark, path, MIXED_SCHEMA, list(MIXED_SCHEMA)), df, tolerance=0
    )


def test_wide_news_table_round_trips(spark, odd, tmp_path):
    write_csv(odd("news_days").repartition(3), str(tmp_path))
    assert_same_rows(
        read_news(spark, str(tmp_path)).select(*NEWS_DAYS), odd("news_days")
    )


def test_non_finite_numbers_are_written_as_empty_fields(spark, tmp_path):
    rows = [(1, math.nan, date(2023, 1, 2)), (2, -math.inf, None)]
    write_csv(
        create_local_dataframe(
            spark, rows, {"a": "int", "b": "double", "c": "date"}
        ).coalesce(1),
        str(tmp_path),
    )
    assert [file.read_text() for file in tmp_path.glob("*.csv")] == [
        "a,b,c\n1,,2023-01-02\n2,,\n"
    ]


@pytest.mark.parametrize("target", ["", "notes.txt"])
def test_write_does_not_overwrite_unrelated_files(spark, tmp_path, target):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        write_csv(spark.range(1), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_columns_are_resolved_from_each_file_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("row_id,neu_avg,neg_avg\n1,0.1,0.2\n")
    reordered_csv = b'neg_avg,a.note,neu_avg,row_id\r\n0.2,"x\r\ny",0.1,2\r\n'
    (tmp_path / "b [copy] 100%.csv").write_bytes(codecs.BOM_UTF8 + reordered_csv)
    (tmp_path / "c.csv.gz").write_bytes(
        gzip.compress(b'"row_id","neg_avg","neu_avg"\n3.0,0.2,0.1\n')
    )
    actual = read_csv(spark, str(tmp_path), FEATURE_ROWS, MEAN_COLUMNS)
    assert actual.columns == [*MEAN_COLUMNS, "a.note"]
    assert sorted(actual.collect()) == [
        (1, 0.1, 0.2, None),
        (2, 0.1, 0.2, "x\r\ny"),
        (3, 0.1, 0.2, None),
    ]


@pytest.mark.parametrize(
    "header, missing",
    [("row_id,neg_avg", ["neu_avg"]), ("row_id,x", ["neu_avg", "neg_avg"])],
)
def test_read_fails_if_any_file_is_missing_required_columns(
    spark, tmp_path, header, missing
):
    (tmp_path / "good.csv").write_text("row_id,neu_avg,neg_avg\n1,0.1,0.2\n")
    (tmp_path / "bad.csv").write_text(f"{header}\n2,0.3\n")
    with pytest.raises(MissingColumnsError, match="bad.csv") as exc_info:
        read_csv(spark, str(tmp_path), FEATURE_ROWS, MEAN_COLUMNS)
    assert exc_info.value.missing == missing


def test_normalizes_vendor_headers_and_null_markers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("date,label,Return,Volume\n2023-01-02,1.0,NA,12\n")
    (row,) = read_csv(
        spark, str(tmp_path / "a.csv"), FEATURE_ROWS, ["trade_date", "day_return"]
    ).collect()
    assert row.asDict() == {
        "trade_date": date(2023, 1, 2),
        "label": 1,
        "volume": 12,
        "day_return": None,
    }


def test_empty_dataframe_is_written_with_header(spark, tmp_path):
    write_csv(create_local_dataframe(spark, [], FEATURE_ROWS), str(tmp_path))
    actual = read_csv(spark, str(tmp_path), FEATURE_ROWS, list(FEATURE_ROWS))
    assert (actual.dtypes, actual.count()) == (list(FEATURE_ROWS.items()), 0)


@pytest.fixture(params=["true", "false"])
def multi_line(request, spark):
    """Run a test with multi-line mode on (files read whole) and off (files split across tasks)."""
    spark.conf.set(MULTI_LINE_SETTING, request.param)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    yield
    spark.conf.unset(MULTI_LINE_SETTING)
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize(
    "record, complaint",
    [
        ("0.7,12,0.1", "label must be int, not 0.7"),
        ("1,many,0.1", "volume must be bigint, not many"),
        ("1,1,234,0.1", "a record has more cells"),
        ("1,1,234,", "a record has more cells"),
    ],
)
def test_malformed_records_raise_instead_of_being_coerced(
    spark, multi_line, tmp_path, record, complaint
):
    (tmp_path / "bad.csv").write_text(
        f"label,volume,day_return\n1,12,0.1\n{record}\n0,13,0.2\n"
    )
    with pytest.raises(Exception, match=f"bad.csv: {complaint}"):
        read_csv(spark, str(tmp_path), FEATURE_ROWS, ["label"]).select(
            "label", "volume"
        ).collect()


def test_short_records_blank_lines_and_empty_files_are_accepted(
    spark, multi_line, tmp_path
):
    (tmp_path / "a.csv").write_text('\nlabel,note,volume\n\n1.00,"a,b,c"\n0\n')
    (tmp_path / "empty.csv").touch()
    assert read_csv(spark, str(tmp_path), FEATURE_ROWS, ["label"]).collect() == [
        (1, None, "a,b,c"),
        (0, None, None),
    ]


def test_reading_headers_does_not_trigger_a_spark_job(spark, tmp_path):
    write_csv(spark.range(100).toDF("row_id"), f"{tmp_path}/rows")
    (tmp_path / "rows" / "other.csv").write_text("label,row_id\n1,100\n")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "headers")
    rows = read_csv(spark, f"{tmp_path}/rows", FEATURE_ROWS, ["row_id"]).collect()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("headers")) == 1
    assert sorted(row.row_id for row in rows) == list(range(101))


@pytest.mark.parametrize("larger", ["a.csv", "b.csv"])
def test_deduplication_keeps_last_row_of_last_file_regardless_of_size(
    spark, multi_line, tmp_path, larger
):
    for name, last_prediction in (("a.csv", 0), ("b.csv", 1)):
        padding = "A,2023-01-02,0,0\n" * (1000 if name == larger else 1)
        rows = f"{padding}A,2023-01-02,0,{last_prediction}\nA,2023-01-03,0.5,0\n"
        (tmp_path / name).write_text(f"symbol,trade_date,day_return,pred_label\n{rows}")
    assert backtest_file_totals(spark, str(tmp_path)).first().strat_final == 1.5


def test_single_symbol_backtest_does_not_require_symbol_column(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "date,Return,pred_label\n2023-01-02,0,1\n2023-01-03,0.5,0\n"
    )
    assert (
        backtest_file_totals(spark, str(tmp_path / "a.csv")).first().strat_final == 1.5
    )


@pytest.mark.parametrize("write", [write_csv, write_table])
def test_previous_output_is_preserved_on_failure_and_archived_on_success(
    spark, tmp_path, write
):
    previous_df = write(spark.range(3), f"{tmp_path}/out")
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        write(
            spark.range(9).selectExpr("1 / (id - 8) AS id").coalesce(1),
            f"{tmp_path}/out",
        )
    assert previous_df.count() == 3 and [path.name for path in tmp_path.iterdir()] == [
        "out"
    ]

    previous_files = sorted(path.name for path in tmp_path.glob("out/part-*"))
    assert write(spark.range(5), f"{tmp_path}/out").count() == 5
    assert (
        sorted(path.name for path in tmp_path.glob("_replaced/out-*/part-*"))
        == previous_files
    )


@pytest.mark.parametrize("write", [write_csv, write_table])
def test_rejects_output_path_containing_input_files(spark, tmp_path, write):
    write_csv(spark.range(3).toDF("row_id"), f"{tmp_path}/some rows")
    df = read_csv(spark, f"{tmp_path}/some rows", FEATURE_ROWS, ["row_id"])
    with pytest.raises(FileExistsError, match="holds input"):
        write(df.distinct(), f"file:{tmp_path}/./some rows/")
    assert df.count() == 3
