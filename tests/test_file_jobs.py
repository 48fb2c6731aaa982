"""Tests for file-based jobs: record order, headers and state after a failure. All data is synthetic."""

import csv
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, run_duckdb_sql
from tests.odd_tables import HOT_SYMBOL
from tickertone.cli import main
from tickertone.jobs import update_run
from tickertone.jobs.backtesting import backtest_file
from tickertone.jobs.features import build_features, export_sorted_features
from tickertone.jobs.inputs import NEWS_COLUMNS
from tickertone.jobs.news_archive import score_news_file
from tickertone.jobs.scoring import score_file
from tickertone.models.trees import with_predictions
from tickertone.operators.backtest import equity_curves
from tickertone.operators.features import build_feature_table
from tickertone.operators.prices import find_rejected_downloads
from tickertone.operators.series import DAILY
from tickertone.plans import features_sql, news_sql, sentiment_sql
from tickertone.plans.features import export_features_in_order
from tickertone.plans.inputs import load_saved_model
from tickertone.schemas import FEATURE_TABLE, OHLCV, SLOTS, MissingColumnsError
from tickertone.sources.csv_files import zero_pad_part_numbers, write_csv
from tickertone.sources.releases import ReleaseStore

INPUT_TABLES = ("news_days", "price_bars")
NEWS_HEADER = ["Date", "Label", *map(str.capitalize, SLOTS)]
FEATURE_HEADER = "date,label,pos_avg,neu_avg,neg_avg,Open,High,Low,Close,Volume,Return,EMA_10,SMA_20,RSI_14,ATR_14"


@pytest.fixture
def many_files(setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")


def read_in_load_order(directory, table_name):
    table = pq.read_table(f"{directory}/{table_name}.parquet")
    return table.sort_by(table.column_names[0]).to_pylist()


def write_file(path, header, rows, columns):
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows(
            [header, *([row[column] for column in columns] for row in rows)]
        )
    return str(path)


def read_records_by_file(directory):
    contents = [path.read_bytes().decode() for path in sorted(directory.glob("*.csv"))]
    return [
        records
        for text in contents
        if (records := list(csv.DictReader(text.splitlines(keepends=True))))
    ]


def test_large_news_file_is_scored_in_parallel_preserving_record_order(
    spark, odd_dir, scorer, setting, tmp_path
):
    path = write_file(
        tmp_path / "news.csv",
        NEWS_HEADER[::-1],
        read_in_load_order(odd_dir, "news_days"),
        NEWS_COLUMNS[::-1],
    )
    setting("spark.sql.files.maxPartitionBytes", "50k")
    select_clause = "SELECT dense_rank() OVER (ORDER BY row_id) AS record_no, * EXCLUDE (row_id, symbol)"
    expected = run_duckdb_sql(
        f"{select_clause} FROM ({sentiment_sql.SCORED_HEADLINES})", odd_dir
    )
    assert_same_rows(
        score_news_file(spark, path, scorer, f"{tmp_path}/scored"), expected
    )
    assert len(list(tmp_path.glob("scored/*.parquet"))) > 10


def test_news_scoring_accepts_empty_file_and_rejects_missing_column(
    spark, scorer, tmp_path
):
    empty_path = write_file(tmp_path / "empty.csv", NEWS_HEADER, [], [])
    assert score_news_file(spark, empty_path, scorer, f"{tmp_path}/scored").count() == 0
    missing_column_path = write_file(tmp_path / "short.csv", NEWS_HEADER[:-1], [], [])
    with pytest.raises(MissingColumnsError, match="top25"):
        score_news_file(spark, missing_column_path, scorer, f"{tmp_path}/scored")


def test_export_is_sorted_across_files_and_returns_record_positions(
    spark, odd_dir, many_files, setting, tmp_path
):
    setting("spark.sql.files.maxRecordsPerFile", "100")
    positions_df = export_sorted_features(
        spark, f"{odd_dir}/feature_rows.parquet", str(tmp_path)
    )
    files = read_records_by_file(tmp_path)
    written_positions = [
        (int(record["row_id"]), file_no)
        for file_no, records in enumerate(files, 1)
        for record in records
    ]
    expected_rows = sorted(
        read_in_load_order(odd_dir, "feature_rows"),
        key=lambda row: (row["symbol"], row["trade_date"]),
    )
    assert len(files) > 12 and [row_id for row_id, _ in written_positions] == [
        row["row_id"] for row in expected_rows
    ]
    actual = sorted(positions_df.select("record_no", "row_id", "file_no").collect())
    assert actual == [
        (record_no, *position)
        for record_no, position in enumerate(written_positions, 1)
    ]
    assert_same_rows(
        positions_df.drop("record_no", "file_no"),
        run_duckdb_sql(features_sql.FINITE_FEATURE_ROWS, odd_dir),
        0,
    )


def test_export_query_matches_reference_sql(spark, sample_dir):
    actual_df = export_features_in_order(spark, sample_dir).drop("file_no")
    assert_same_rows(
        actual_df, run_duckdb_sql(features_sql.RECORD_POSITIONS, sample_dir)
    )


def test_zero_padded_part_files_sort_in_numeric_order(spark, tmp_path):
    part_numbers = [(2, 0), (2, 999), (2, 1000), (20_000, 0), (100_000, 0)]
    for task, part in part_numbers:
        (tmp_path / f"part-{task:05}-{'0' * 36}-c{part:03}.csv").write_text(
            f"{task} {part}"
        )
    zero_pad_part_numbers(spark, str(tmp_path))
    assert [path.read_text() for path in sorted(tmp_path.iterdir())] == [
        f"{task} {part}" for task, part in part_numbers
    ]


def test_ordered_scoring_preserves_load_order_of_duplicate_dates(
    spark, odd, odd_dir, many_files, tmp_path
):
    write_csv(
        odd("feature_rows").orderBy("row_id").withColumnRenamed("row_id", "note"),
        f"{tmp_path}/features",
    )
    path_args = [
        f"--features={tmp_path}/features",
        f"--model={odd_dir}/saved_trees.parquet",
        f"--output={tmp_path}/scored",
    ]
    main(["score", *path_args, "--in-order"])
    files = read_records_by_file(tmp_path / "scored")
    keys = [
        (record["symbol"], record["trade_date"], int(record["note"]))
        for records in files
        for record in records
    ]
    assert (
        len(files) > 1
        and len(keys) == odd("feature_rows").count()
        and keys == sorted(keys)
    )
    assert "row_id" not in files[0][0]


@pytest.mark.parametrize(
    "output", ["in/features", "in/features/sorted", "in", "in/./features/"]
)
def test_rejects_output_path_overlapping_input(spark, tmp_path, output):
    (tmp_path / "in" / "features").mkdir(parents=True)
    (tmp_path / "in" / "features" / "part-0.csv").write_text("trade_date\n2023-01-02\n")
    with pytest.raises(FileExistsError, match="overlaps"):
        export_sorted_features(
            spark, f"{tmp_path}/in/features", f"file:{tmp_path}/{output}"
        )
    assert [path.name for path in tmp_path.rglob("*")] == [
        "in",
        "features",
        "part-0.csv",
    ]


def test_single_instrument_needs_no_symbol_column_and_preserves_headers(
    spark, odd, odd_dir, scorer, many_files, tmp_path
):
    news, bars = (
        [
            row
            for row in read_in_load_order(odd_dir, name)
            if row["symbol"] == HOT_SYMBOL
        ]
        for name in INPUT_TABLES
    )
    news_path = write_file(tmp_path / "news.csv", NEWS_HEADER, news, NEWS_COLUMNS)
    price_header = ["Date", "Open", "High", "Low", "Close", "Volume"]
    price_path = write_file(
        tmp_path / "prices.csv", price_header, bars, ["trade_date", *OHLCV]
    )
    build_features(spark, news_path, price_path, scorer, f"{tmp_path}/features")
    score_file(
        spark,
        f"{odd_dir}/saved_trees.parquet",
        f"{tmp_path}/features",
        f"{tmp_path}/scored",
        decimals=8,
    )

    for directory, header_suffix in (
        ("features", ",Volume_lag1"),
        ("scored", ",Volume_lag1,pred_prob,pred_label"),
    ):
        files = read_records_by_file(tmp_path / directory)
        dates = [
            date.fromisoformat(record["date"])
            for records in files
            for record in records
        ]
        assert (
            len(files) > 1
            and ",".join(files[0][0]) == FEATURE_HEADER + header_suffix
            and dates == sorted(set(dates))
        )

    features_df = build_feature_table(
        odd("news_days"), odd("price_bars"), scorer
    ).where(F.col("symbol") == HOT_SYMBOL)
    curves_df = backtest_file(spark, f"{tmp_path}/scored", keep=["label", "pred_prob"])
    expected_df = equity_curves(
        with_predictions(features_df, load_saved_model(spark, odd_dir), decimals=8),
        DAILY,
    )
    assert_same_rows(curves_df, expected_df.select(curves_df.columns))
    with pytest.raises(MissingColumnsError, match="symbol"):
        build_features(
            spark,
            news_path,
            f"{odd_dir}/price_bars.parquet",
            scorer,
            f"{tmp_path}/features",
        )


def test_update_quarantines_invalid_deliveries_and_is_atomic(
    spark, odd, odd_dir, scorer, tmp_path
):
    tables = [*INPUT_TABLES, "news_files", "price_downloads", "saved_trees"]
    paths = update_run.UpdatePaths(*(f"{odd_dir}/{name}.parquet" for name in tables))
    path_args = [
        f"--{name.replace('_', '-')}={path}" for name, path in paths._asdict().items()
    ]
    main(
        [
            "update",
            *path_args,
            f"--token-weights={odd_dir}/token_weights.parquet",
            f"--output={tmp_path}",
        ]
    )
    first_release = ReleaseStore(spark, str(tmp_path)).read()

    report_pdf = run_duckdb_sql(news_sql.FILE_REPORT, odd_dir).to_pandas()
    assert dict(first_release["quarantine"].groupBy("reason").count().collect()) == {
        "missing_columns": (~report_pdf.file_ok).sum(),
        "too_long": report_pdf.too_long.sum(),
        "bad_date": report_pdf.bad_date.sum(),
        "missing_fields": find_rejected_downloads(odd("price_downloads")).count(),
    }
    active_signals_df = (
        first_release["signal_changes"]
        .where("signal_change != 'withdrawn'")
        .withColumnRenamed("new_prob", "pred_prob")
    )
    assert_same_rows(
        *[
            df.select(*DAILY.columns, "pred_prob")
            for df in (first_release["predictions"], active_signals_df)
        ],
        0,
    )
    assert {*FEATURE_TABLE, "pred_label"} < set(
        read_records_by_file(next(tmp_path.glob("_tables/*/predictions")))[0][0]
    )

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="made to fail"
    ):
        patch.setattr(
            update_run,
            "signal_changes",
            lambda old, new: new.selectExpr("int(raise_error('made to fail'))"),
        )
        update_run.apply_deliveries(spark, paths, scorer, str(tmp_path))
    assert ReleaseStore(spark, str(tmp_path)).read().number == 1
    retry_release = update_run.apply_deliveries(spark, paths, scorer, str(tmp_path))
    for name in first_release:
        assert_same_rows(retry_release[name], first_release[name])
