"""Test atomic publishing: readers see a complete output during a publish, after a crash at any step, and after a rollback."""

import threading
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_same_rows
from tickertone.cli import main
from tickertone.jobs.backtesting import backtest_file_totals
from tickertone.jobs.inputs import read_features
from tickertone.sources import manifests, outputs
from tickertone.sources.csv_files import write_csv
from tickertone.sources.files import create_once, move
from tickertone.sources.releases import ReleaseStore
from tickertone.sources.tables import write_table


class SimulatedCrash(BaseException):
    """Simulates abrupt termination of the application."""


def stop(*_):
    raise SimulatedCrash


@pytest.fixture
def store(spark, tmp_path):
    return ReleaseStore(spark, f"{tmp_path}/a store [1]")


def create_marker_df(spark, marker):
    return spark.range(marker, marker + 1, numPartitions=1).toDF("row_id")


def create_draft(spark, store, marker):
    draft = store.draft()
    draft.write("one", create_marker_df(spark, marker))
    draft.write("other", create_marker_df(spark, marker), as_csv=True)
    return draft


def collect_markers(release):
    return [row.row_id for name in ("one", "other") for row in release[name].collect()]


def test_release_numbering_rollback_and_snapshot_isolation(spark, store):
    with pytest.raises(LookupError, match="no release"):
        store.read()
    assert create_draft(spark, store, 10).publish() == 1
    snapshot_df = store.read()["one"]
    assert create_draft(spark, store, 20).publish() == 2
    assert collect_markers(store.read()) == [20, 20] and snapshot_df.collect() == [
        (10,)
    ]

    for release_number in (1, 2, 1):
        store.roll_back(release_number)
        assert store.read().number == release_number
    assert collect_markers(store.read()) == [10, 10] and collect_markers(
        store.read(2)
    ) == [20, 20]
    with pytest.raises(LookupError, match="no release 3"):
        store.roll_back(3)
    assert create_draft(spark, store, 30).publish() == store.read().number == 3


def test_crash_before_manifest_does_not_publish_or_consume_release_number(
    spark, store, tmp_path, monkeypatch
):
    create_draft(spark, store, 10).publish()
    store.draft().write("one", create_marker_df(spark, 11))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(manifests, "create_once", stop)
        create_draft(spark, store, 12).publish()
    (next(tmp_path.glob("*/_releases")) / "000002.json.0123.pending").write_text(
        '{"cut sho'
    )

    assert store.numbers() == [1] and collect_markers(store.read()) == [10, 10]
    assert create_draft(spark, store, 20).publish() == 2 and collect_markers(
        store.read()
    ) == [20, 20]


def test_concurrent_publishes_get_unique_numbers_and_reads_stay_consistent(
    spark, store
):
    create_draft(spark, store, 0).publish()
    write_barrier = threading.Barrier(4, timeout=120)

    def publish(marker):
        draft = create_draft(spark, store, marker)
        write_barrier.wait()
        return draft.publish()

    with ThreadPoolExecutor(4) as pool:
        futures = {marker: pool.submit(publish, marker) for marker in range(1, 5)}
        while not all(future.done() for future in futures.values()):
            first_marker, second_marker = collect_markers(store.read())
            assert first_marker == second_marker
    assert (
        sorted(future.result() for future in futures.values())
        == store.numbers()[1:]
        == [2, 3, 4, 5]
    )
    assert all(
        collect_markers(store.read(future.result())) == [marker, marker]
        for marker, future in futures.items()
    )


def test_create_once_does_not_overwrite(spark, tmp_path):
    assert [
        create_once(spark, f"{tmp_path}/a b", text) for text in ("first", "second")
    ] == [True, False]
    assert [path.read_text() for path in tmp_path.iterdir()] == ["first"]


def test_reading_release_with_missing_file_raises(spark, store, tmp_path):
    draft = store.draft()
    draft.write("one", spark.range(4, numPartitions=2))
    draft.publish()
    next(tmp_path.rglob("part-*")).unlink()
    with pytest.raises(OSError, match="no longer holds"):
        store.read()["one"]


@pytest.mark.parametrize("write", [write_csv, write_table])
def test_writes_to_store_create_releases_and_jobs_read_current_release(
    spark, tmp_path, write
):
    store = ReleaseStore(spark, str(tmp_path))
    store.create()
    first, second = (
        write(create_marker_df(spark, marker), str(tmp_path)) for marker in (1, 2)
    )
    assert first.collect() == [(1,)] and second.collect() == read_features(
        spark, str(tmp_path), []
    ).collect() == [(2,)]
    store.roll_back(1)
    assert read_features(spark, str(tmp_path), []).collect() == [(1,)]


def test_store_rejects_nonempty_directory_and_partial_overwrite(spark, tmp_path):
    write_csv(create_marker_df(spark, 1), f"{tmp_path}/plain")
    with pytest.raises(FileExistsError, match="in use"):
        ReleaseStore(spark, f"{tmp_path}/plain").create()
    create_draft(spark, ReleaseStore(spark, f"{tmp_path}/store"), 1).publish()
    for path in ("store", "store/one"):
        with pytest.raises(FileExistsError, match="release"):
            write_csv(create_marker_df(spark, 2), f"{tmp_path}/{path}")


@pytest.mark.parametrize("renames_done", [0, 1, 2])
def test_crash_during_directory_swap_leaves_complete_output(
    spark, tmp_path, monkeypatch, renames_done
):
    path = f"{tmp_path}/out"
    steps = iter([move] * renames_done)
    write_csv(create_marker_df(spark, 1), path)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(outputs, "move", lambda *args: next(steps, stop)(*args))
        write_csv(create_marker_df(spark, 2), path)
    assert read_features(spark, path, []).collect() == [
        (2 if renames_done == 2 else 1,)
    ]
    assert write_csv(create_marker_df(spark, 3), path).collect() == [(3,)] and not list(
        tmp_path.glob("_outgoing/*")
    )


def test_cli_publishes_predictions_with_matching_backtest_and_rolls_back(
    spark, odd, odd_dir, tmp_path, capsys
):
    store_path = f"{tmp_path}/store"
    columns = odd("prediction_rows").columns
    write_csv(odd("prediction_rows").limit(0), f"{tmp_path}/none")
    for predictions_path in (f"{odd_dir}/prediction_rows.parquet", f"{tmp_path}/none"):
        main(["publish", f"--predictions={predictions_path}", f"--store={store_path}"])
    store = ReleaseStore(spark, store_path)
    assert [df.count() for df in store.read().values()] == [0, 0]

    main(["releases", f"--store={store_path}", "--roll-back=1"])
    assert "|1         |predictions, backtest|true" in capsys.readouterr().out
    assert sorted(store.read()["predictions"].columns) == sorted(columns)
    totals = backtest_file_totals(
        spark, f"{store_path}/predictions", ["model_name", "symbol"]
    )
    assert_same_rows(store.read()["backtest"], totals)
