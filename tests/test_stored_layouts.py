"""Tests for storage layout optimizations: monthly partition pruning and shuffle-free bucketed joins."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tickertone.cli import main
from tickertone.jobs.feature_sides import BucketedFeatureStore
from tickertone.jobs.features import build_features, build_features_as_known
from tickertone.jobs.price_archive import PriceArchive
from tickertone.operators.features import build_feature_table, join_co_partitioned
from tickertone.operators.prices import get_bars_between, get_latest_bars
from tickertone.operators.series import DAILY
from tickertone.schemas import OHLCV
from tickertone.sources import versions
from tickertone.sources.buckets import read_bucketed, write_bucketed
from tickertone.sources.files import create_once
from tickertone.sources.tables import create_local_dataframe, write_table

BAR_COLUMNS = [*DAILY.columns, *OHLCV]


def corrupt_month_partitions(archive_dir, *months):
    """Corrupt the Parquet files for the given months so that any scan of them fails."""
    for month in months:
        for path in archive_dir.glob(
            f"version=*/*/trade_month=2023-{month:02}-01/*.parquet"
        ):
            path.write_bytes(b"spoilt for the test")


def test_archive_loads_are_order_independent_and_idempotent(spark, odd, tmp_path):
    archive = PriceArchive(spark, f"{tmp_path}/an archive")
    bars = odd("price_bars")
    assert not archive.exists() and archive.read().count() == 0
    for predicate in (
        "bar_id % 2 = 0",
        "month(trade_date) = 9",
        "bar_id % 2 != 0 AND month(trade_date) != 9",
        "false",
    ):
        archive.add(bars.filter(predicate))
    assert_same_rows(archive.read().select(BAR_COLUMNS), get_latest_bars(bars))
    assert [path.name for path in tmp_path.glob("*/version=2/*/trade_month=*")] == [
        "trade_month=2023-09-01"
    ]

    next(tmp_path.glob("*/version=3/*/_SUCCESS")).unlink()
    assert_same_rows(
        archive.read().select(BAR_COLUMNS),
        get_latest_bars(bars.filter("bar_id % 2 = 0 OR month(trade_date) = 9")),
    )


def test_no_data_loss_when_concurrent_writer_claims_version_then_crashes(
    spark, odd, tmp_path, monkeypatch
):
    archive = PriceArchive(spark, str(tmp_path))
    bars = odd("price_bars")

    def claim_then_crash(*args):
        create_once(*args)
        raise InterruptedError

    def claim_after_concurrent_writer(*args):
        monkeypatch.setattr(versions, "create_once", claim_then_crash)
        with pytest.raises(InterruptedError):
            archive.add(bars.filter("bar_id % 2 = 0"))
        assert not archive.exists()
        monkeypatch.undo()
        return create_once(*args)

    monkeypatch.setattr(versions, "create_once", claim_after_concurrent_writer)
    assert archive.add(bars.filter("bar_id % 2 != 0")) == 2
    assert_same_rows(archive.read().select(BAR_COLUMNS), get_latest_bars(bars))


def test_range_reads_news_joins_and_upserts_prune_month_partitions(
    spark, odd, odd_dir, scorer, setting, tmp_path
):
    main(
        [
            "archive",
            f"--prices={odd_dir}/price_bars.parquet",
            f"--archive={tmp_path}/archive",
        ]
    )
    archive = PriceArchive(spark, f"{tmp_path}/archive")
    bars = odd("price_bars")
    corrupt_month_partitions(tmp_path / "archive", 8, 12)
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        archive.read().collect()

    start, end = date(2023, 9, 12), date(2023, 12, 1)
    assert_same_rows(
        archive.between(start, end).select(BAR_COLUMNS),
        get_bars_between(bars, start, end),
    )
    archive.add(bars.filter("month(trade_date) = 10"))
    news = write_table(
        odd("news_days").filter("month(news_date) IN (9, 11)"), f"{tmp_path}/news"
    )
    assert (
        "dynamicpruning"
        in archive.around_news(news)._jdf.queryExecution().executedPlan().toString()
    )
    job_args = f"{tmp_path}/news", f"{tmp_path}/archive", scorer, f"{tmp_path}/features"
    expected = build_feature_table(news, bars, scorer).toArrow()
    assert expected.num_rows > 50
    assert_same_rows(build_features(spark, *job_args), expected)
    with pytest.raises(ValueError, match="no superseded bars"):
        build_features_as_known(spark, *job_args)


def test_old_version_stays_readable_and_changes_scan_only_rewritten_partitions(
    spark, odd, tmp_path
):
    archive = PriceArchive(spark, str(tmp_path))
    bars = odd("price_bars")
    assert archive.add(bars) == 1
    archive_v1 = PriceArchive(spark, str(tmp_path), version=1)
    redelivered_bars = (
        archive_v1.read()
        .filter("month(trade_date) = 10")
        .withColumn("bar_id", F.col("bar_id") + (1 << 40))
    )
    is_corrected = F.expr("day(trade_date) = 18 AND close_price IS NOT NULL")
    assert (
        archive.add(
            redelivered_bars.withColumn(
                "close_price", F.when(~is_corrected, F.col("close_price"))
            )
        )
        == 2
    )
    assert_same_rows(
        archive_v1.changes_since(0).filter("bar_change = 'added'").select(BAR_COLUMNS),
        get_latest_bars(bars),
    )

    expected = (
        redelivered_bars.filter(is_corrected)
        .selectExpr(*DAILY.columns, "'revised'", "NULL", "close_price")
        .collect()
    )
    corrupt_month_partitions(tmp_path, 8, 9, 11, 12)
    changes = (
        archive.changes_since(1)
        .select(*DAILY.columns, "bar_change", "close_price", "old_close_price")
        .collect()
    )
    assert (
        expected
        and sorted(changes) == sorted(expected)
        and archive.changes_since(2).isEmpty()
    )
    with pytest.raises(ValueError, match="cannot be added to"):
        archive_v1.add(bars)
    with pytest.raises(ValueError, match="is later than"):
        archive_v1.changes_since(2)
    with pytest.raises(LookupError, match="no version 3"):
        archive.changes_since(3)


def test_cli_writes_changes_and_rejects_path_overlapping_archive(
    spark, odd, odd_dir, tmp_path
):
    command = [
        "archive",
        f"--prices={odd_dir}/price_bars.parquet",
        f"--archive={tmp_path}/archive",
    ]
    with pytest.raises(FileExistsError, match="overlaps"):
        main([*command, f"--changes={tmp_path}/archive"])
    for expected_count in (get_latest_bars(odd("price_bars")).count(), 0):
        main([*command, f"--changes={tmp_path}/changes"])
        assert (
            spark.read.csv(
                f"{tmp_path}/changes", header=True, multiLine=True, escape='"'
            ).count()
            == expected_count
        )


def test_bucketed_feature_join_avoids_shuffle_in_new_session(
    spark, odd, scorer, tmp_path
):
    news = odd("news_days")
    bars = odd("price_bars")
    store_dir = f"{tmp_path}/it's a folder"
    store = BucketedFeatureStore(spark, store_dir, buckets=5)
    store.store_prices(bars, news)
    store.store_sentiment("lexicon", news.limit(0), scorer)
    assert store.features("lexicon").count() == 0
    store.store_sentiment("lexicon", news, scorer)

    new_session = spark.newSession()
    new_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    features = BucketedFeatureStore(new_session, store_dir).features("lexicon")
    assert_same_rows(features, build_feature_table(news, bars, scorer))
    plan = features._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "SelectedBucketsCount: 5 out of 5" in plan
    assert len(list(tmp_path.glob("*/prices/*/*/*.parquet"))) == 5
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


@pytest.mark.parametrize("side, repeated", [("left", 1), ("right", 3)])
def test_co_partitioned_join_rejects_duplicate_keys_even_if_unmatched(
    spark, tmp_path, side, repeated
):
    for name in ("left", "right"):
        keys = [1, 2, None, None, *[repeated] * 2 * (name == side)]
        df = create_local_dataframe(
            spark, [(key,) for key in keys], {"key": "int"}
        ).withColumn(name, F.lit(name))
        write_bucketed(df, f"{tmp_path}/{name}", ["key"], 2)
    joined_df = join_co_partitioned(
        *(read_bucketed(spark, f"{tmp_path}/{name}") for name in ("left", "right")),
        ["key"],
    )
    with pytest.raises(Exception, match=f"the {side} side repeats the key {repeated}"):
        joined_df.count()
