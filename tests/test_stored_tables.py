from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from tickertone.limits import TooManyRowsError, collect_bounded
from tickertone.sources.stored_tables import VISIBLE_COLUMN, AppendTable, KeyedTable
from tickertone.sources.tables import create_local_dataframe
from tickertone.sources.workspace import (
    materialize,
    new_staging_path,
    scratch_folder,
    get_checkpoint_dir,
)

SCHEMA = {"key": "string", "day": "date", "value": "int"}
MONDAY = date(2023, 1, 2)
TUESDAY = date(2023, 1, 3)


@pytest.fixture
def table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key", "day"], "day")
    write(
        table,
        0,
        ("a", MONDAY, 1, True),
        ("a", TUESDAY, 2, True),
        ("b", MONDAY, 3, True),
    )
    write(
        table,
        1,
        ("a", MONDAY, None, True),
        ("b", MONDAY, 4, False),
        ("c", MONDAY, 5, True),
    )
    return table


MERGED_ROWS = [("a", MONDAY, None), ("a", TUESDAY, 2), ("c", MONDAY, 5)]


def write(table, version, *rows):
    table.write(
        create_local_dataframe(
            table.spark, rows, {**SCHEMA, VISIBLE_COLUMN: "boolean"}
        ),
        version,
    )


def test_batches_apply_upserts_and_deletes(table):
    assert sorted(table.read().collect()) == MERGED_ROWS


def test_lookup_returns_tombstones_and_earlier_versions(spark, table):
    keys_df = create_local_dataframe(
        spark, [("b", MONDAY), ("b", TUESDAY)], {"key": "string", "day": "date"}
    )
    assert table.lookup(keys_df).collect() == [("b", MONDAY, 4, False)]
    assert table.lookup(keys_df, before=1).collect() == [("b", MONDAY, 3, True)]
    assert table.lookup(keys_df, before=0).isEmpty()
    assert table.lookup(keys_df.limit(0)).isEmpty()


def test_lookup_pushes_down_day_filter(spark, tmp_path, capsys):
    events = spark.range(1000).selectExpr("timestamp_seconds(id * 43200) AS at")
    table = AppendTable(spark, str(tmp_path), {"at": "timestamp"}, "at")
    table.write(events, 0)
    result_df = table.overlapping(
        events.filter("unix_seconds(at) IN (86400, 400 * 86400)")
    )
    result_df.explain("formatted")
    assert "PushedFilters: [In(day_no, [1,400])]" in capsys.readouterr().out
    assert result_df.count() == 4


def test_early_start_for_one_key_does_not_scan_history_of_other_keys(
    spark, setting, tmp_path
):
    setting("spark.sql.adaptive.enabled", "false")
    setting("parquet.page.row.count.limit", "500")
    columns = (
        "string(id % 20000) AS key",
        "date_from_unix_date(id DIV 20000) AS day",
        "int(id) AS value",
    )
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key", "day"], "day")
    table.write(spark.range(20 * 20_000, numPartitions=2).selectExpr(*columns), 0)

    start_dates = spark.range(100).selectExpr(
        "string(id) AS key", "date_from_unix_date(IF(id = 77, 0, 19)) AS start"
    )
    result_df = table.history_since(start_dates, "start").select("value")
    expected = [day * 20_000 + 77 for day in range(19)] + [
        19 * 20_000 + key for key in range(100)
    ]
    assert sorted(value for (value,) in result_df.collect()) == expected
    scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 20_000 <= scan.metrics().apply("numOutputRows").value() <= 2 * 20_000
    assert table.history_since(start_dates.limit(0), "start").isEmpty()


def test_committed_batch_is_not_rewritten(table):
    write(table, 1, ("a", MONDAY, 99, True))
    assert sorted(table.read().collect()) == MERGED_ROWS


def test_uncommitted_batch_is_ignored_then_replaced(table, tmp_path):
    write(table, 2, ("x", MONDAY, 6, True))
    next(tmp_path.glob("batches/version=2/*/_SUCCESS")).unlink()
    assert sorted(table.read().collect()) == MERGED_ROWS
    write(table, table.next_version(), ("y", MONDAY, 7, True))
    assert sorted(table.read().collect()) == [*MERGED_ROWS, ("y", MONDAY, 7)]


def test_reads_use_snapshot_instead_of_compacted_batches(table):
    table.compact()
    assert all("/snapshots/" in file for file in table.read().inputFiles())
    write(table, 2, ("c", MONDAY, 8, True))
    assert sorted(table.read().collect()) == [*MERGED_ROWS[:2], ("c", MONDAY, 8)]
    assert table.history(before=1).count() == 3


def test_auto_compaction_bounds_directories_listed_and_read(table, tmp_path):
    table.batches_per_snapshot = 3
    for version in range(2, 14):
        write(table, version, ("c", MONDAY, version, True))
        assert len({Path(file).parent for file in table.read().inputFiles()}) <= 3 + 1
        assert len(list(tmp_path.glob("*/version=*"))) <= 2 * 3 + 2
    write(table, 1, ("a", MONDAY, 99, True))
    assert sorted(table.read().collect()) == [*MERGED_ROWS[:2], ("c", MONDAY, 13)]
    assert table.next_version() == 14


def test_staging_files_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_staging_path(spark, "x") != new_staging_path(spark, "x")
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(3), "x").inputFiles()
    )
    with scratch_folder(spark) as scratch_dir:
        assert Path(scratch_dir).is_dir() and Path(scratch_dir).parent == Path(
            checkpoint_dir
        )
    assert not Path(scratch_dir).exists()


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)


def test_collect_bounded_returns_all_rows_or_raises(spark):
    assert len(collect_bounded(spark.range(5), 5, "rows")) == 5
    with pytest.raises(TooManyRowsError):
        collect_bounded(spark.range(6), 5, "rows")
