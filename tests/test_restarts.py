"""Test that stateful jobs produce the same rows regardless of arrival order or where they crash."""

from contextlib import suppress
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, run_duckdb_sql
from tickertone.jobs.feature_refresh import IncrementalFeatureRefresh
from tickertone.jobs.ingest import (
    NewsFileIngest,
    convert_model_outputs,
    split_price_bars,
)
from tickertone.jobs.price_store import PriceStore
from tickertone.jobs.score_store import ScoreStore
from tickertone.operators.features import build_feature_table
from tickertone.operators.indicators import compute_complete_indicators
from tickertone.operators.prices import get_latest_bars
from tickertone.plans import (
    indicators_sql,
    news_sql,
    prices_sql,
    sentiment_sql,
    streams_sql,
)
from tickertone.plans.inputs import load_saved_model
from tickertone.sources import stored_tables
from tickertone.sources.stored_tables import COMPACTION_SETTING
from tickertone.sources.versions import write_version
from tickertone.streaming.features import FeatureChanges
from tickertone.streaming.job import read_landing_stream
from tickertone.streaming.prices import DailyBars, LiveIndicators
from tickertone.streaming.sentiment import (
    DailySentiment,
    HeadlineScoring,
    NewsBursts,
    SlidingSentiment,
)
from tickertone.streaming.signals import FeatureScoring, LiveSignals, ModelMonitor

STREAM_JOBS = [
    (DailySentiment, ["scorer"], ["news_days"], sentiment_sql.DAILY_SENTIMENT),
    (HeadlineScoring, ["scorer"], ["headline_feed"], streams_sql.STORED_HEADLINES),
    (SlidingSentiment, ["scorer"], ["headline_feed"], streams_sql.SLIDING_SENTIMENT),
    (NewsBursts, ["scorer"], ["headline_feed"], streams_sql.NEWS_BURSTS),
    (DailyBars, [], ["intraday_bars"], streams_sql.BARS_BY_DAY),
    (LiveIndicators, [], ["price_bars"], indicators_sql.DAILY_INDICATORS),
    (FeatureScoring, ["model"], ["feature_rows"], streams_sql.LATEST_SIGNALS),
    (
        LiveSignals,
        ["scorer", "model"],
        ["news_days", "price_bars"],
        streams_sql.LIVE_SIGNALS,
    ),
    (ModelMonitor, [], ["prediction_rows"], streams_sql.WEEKLY_ACCURACY),
]


class Stopped(Exception):
    pass


@pytest.fixture
def stops(spark, monkeypatch):
    """Crash each table's first write of version 1, leaving its data files without a _SUCCESS marker.

    Tables compact after two batches, so the snapshot write for that version crashes too.
    """
    crashed_dirs = set()

    def write_or_crash(df, directory, version):
        path = write_version(df, directory, version)
        if version == 1 and directory not in crashed_dirs:
            crashed_dirs.add(directory)
            Path(path, "_SUCCESS").unlink()
            raise Stopped
        return path

    monkeypatch.setattr(stored_tables, "write_version", write_or_crash)
    spark.conf.set(COMPACTION_SETTING, "2")
    yield crashed_dirs
    spark.conf.unset(COMPACTION_SETTING)


def retry_until_complete(crashed_dirs, run_job):
    """Retry ``run_job`` after each simulated crash until it succeeds twice in a row. Other failures propagate."""
    while True:
        crash_count = len(crashed_dirs)
        try:
            run_job()
            run_job()
            return
        except (Stopped, StreamingQueryException):
            if len(crashed_dirs) == crash_count:
                raise


@pytest.mark.parametrize(
    "job_type, needs, tables, sql",
    STREAM_JOBS,
    ids=[job[0].__name__ for job in STREAM_JOBS],
)
def test_streams_handle_out_of_order_data_and_crashes(
    spark, odd, odd_dir, scorer, stops, tmp_path, job_type, needs, tables, sql
):
    models = {"scorer": scorer, "model": load_saved_model(spark, odd_dir)}
    landing_dirs = {name: str(tmp_path / name) for name in tables}

    def create_job():
        return job_type(spark, str(tmp_path / "job"), *[models[name] for name in needs])

    for batch_index in range(3):
        for name in tables:
            batched_df = odd(name).withColumn("delivery", F.floor(F.rand(seed=1) * 3))
            batched_df.where(F.col("delivery") == batch_index).write.parquet(
                landing_dirs[name], mode="append"
            )
        retry_until_complete(
            stops,
            lambda: create_job().catch_up(read_landing_stream(spark, landing_dirs)),
        )
    assert stops
    assert_same_rows(create_job().result(), run_duckdb_sql(sql, odd_dir))


def test_late_headlines_are_quarantined_once(spark, odd, odd_dir, scorer, tmp_path):
    job = SlidingSentiment(spark, str(tmp_path), scorer)
    job.apply(odd("headline_feed"), 0)
    assert job.apply(odd("headline_feed"), 1).isEmpty()
    late_sql = f"SELECT headline_id FROM ({streams_sql.STORED_HEADLINES}) WHERE is_late AND symbol IS NOT NULL"
    assert_same_rows(
        job.too_late.read().select("headline_id"), run_duckdb_sql(late_sql, odd_dir)
    )


def test_new_day_does_not_read_or_rewrite_stored_bars(spark, odd, tmp_path):
    job = LiveIndicators(spark, str(tmp_path))
    is_last_day = F.col("trade_date") == "2023-12-28"
    job.apply(odd("price_bars").where(~is_last_day), 0)
    for file in tmp_path.glob("indicators/**/*.parquet"):
        # Corrupted on purpose, so that any read would fail.
        file.write_bytes(b"unreadable")
    changed_df = job.apply(odd("price_bars").where(is_last_day), 1)
    assert changed_df.count() == changed_df.where(is_last_day).count() > 0


def test_inactive_symbol_resumes_from_historical_bars(spark, odd, tmp_path):
    bars = odd("price_bars").where(
        "trade_date NOT BETWEEN '2023-09-15' AND '2023-12-15'"
    )
    job = LiveIndicators(spark, str(tmp_path))
    is_old = F.col("trade_date") < "2023-09-15"
    job.apply(bars.where(is_old), 0)
    assert job.apply(bars.limit(0), 1).isEmpty()
    assert not job.apply(bars.where(~is_old), 2).where("visible").isEmpty()
    assert_same_rows(
        job.result(), compute_complete_indicators(get_latest_bars(bars)), tolerance=0
    )


def test_incremental_refresh_deletes_and_restores_rows(
    spark, odd, scorer, stops, tmp_path
):
    news, bars = odd("news_days"), odd("price_bars")
    day_bars = bars.where("trade_date = '2023-10-02'")
    retracted_bars = day_bars.withColumns(
        {"bar_id": F.col("bar_id") + 10**6, "close_price": F.lit(None).cast("double")}
    )
    restored_bars = day_bars.withColumn("bar_id", F.col("bar_id") + 10**7)
    refresh = IncrementalFeatureRefresh(spark, str(tmp_path), scorer)

    retry_until_complete(stops, lambda: refresh.apply(news, bars, 1))
    initial_features = refresh.features.read().toArrow()
    refresh.apply(news.limit(0), retracted_bars, 2)
    assert refresh.features.read().count() < initial_features.num_rows
    assert_same_rows(
        refresh.features.read().drop("first_load"),
        build_feature_table(news, bars.union(retracted_bars), scorer),
    )
    refresh.apply(news.limit(0), restored_bars, 3)
    assert_same_rows(refresh.features.read(), initial_features)


def test_late_news_backfills_features_and_new_day_writes_only_new_rows(
    spark, odd, scorer, tmp_path
):
    news, bars = odd("news_days"), odd("price_bars")
    is_early = F.col("news_date") < "2023-10-10"
    is_last_day = F.col("trade_date") == "2023-12-28"
    refresh = IncrementalFeatureRefresh(spark, str(tmp_path), scorer)
    refresh.apply(news.where(~is_early), bars.where(~is_last_day), 1)
    expected = build_feature_table(
        news.where(~is_early), bars.where(~is_last_day), scorer
    )
    assert_same_rows(refresh.features.read().drop("first_load"), expected)

    refresh.apply(news.where(is_early), bars.limit(0), 2)
    written_df = refresh.apply(news.limit(0), bars.where(is_last_day), 3)
    assert written_df.count() == written_df.where(is_last_day).count() > 0
    assert_same_rows(
        refresh.features.read().drop("first_load"),
        build_feature_table(news, bars, scorer),
    )


def test_batch_outputs_are_joined_without_redundant_deduplication(
    spark, odd, scorer, tmp_path, capsys
):
    FeatureChanges(spark, str(tmp_path), scorer).apply(
        odd("news_days"), odd("price_bars"), 1
    ).explain()
    plan = capsys.readouterr().out
    assert (
        "Aggregate" not in plan
        and plan.count("Join") == 1
        and plan.count("FileScan") == 2
    )


def test_live_signals_scan_batch_at_most_three_times_and_handle_nulls_and_duplicates(
    spark, odd, odd_dir, scorer, tmp_path
):
    df = odd("news_days").unionByName(odd("price_bars"), allowMissingColumns=True)
    record_id = F.coalesce("row_id", "bar_id")
    null_columns = ["symbol", "news_date", "label"]
    null_exprs = {
        name: F.when(record_id % 41 != index, F.col(name))
        for index, name in enumerate(null_columns)
    }
    df = df.union(df.where(record_id % 5 == 0)).withColumns(null_exprs).coalesce(1)
    rows_read = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def count_read():
        rows_read.add(1)
        return True

    full_job, incremental_job = (
        LiveSignals(
            spark, f"{tmp_path}/{name}", scorer, load_saved_model(spark, odd_dir)
        )
        for name in "ab"
    )
    in_second_batch = F.hash("row_id", "bar_id") % 3 == 0
    full_job.apply(df, 0)
    incremental_job.apply(df.where(~in_second_batch), 0)
    incremental_job.apply(
        df.where(in_second_batch).where(count_read.asNondeterministic()()), 1
    )
    assert not full_job.result().isEmpty()
    assert_same_rows(incremental_job.result(), full_job.result())
    assert 0 < rows_read.value <= 3 * df.where(in_second_batch).count()


def test_merging_downloads_is_idempotent(spark, odd, odd_dir, stops, tmp_path):
    store = PriceStore(spark, str(tmp_path))
    store.initialize(odd("price_bars"))
    retry_until_complete(stops, lambda: store.merge(odd("price_downloads")))
    assert_same_rows(store.bars.read(), run_duckdb_sql(prices_sql.MERGED_BARS, odd_dir))
    fields = ["Open", "High", "Low", "Close", "Volume"]
    missing_fields = [
        (
            row.download_id,
            [field for field in fields if (field, "T") not in (row.headings or [])],
        )
        for row in odd("price_downloads").collect()
    ]
    actual = store.quarantine.read().select("download_id", "missing_fields").collect()
    assert sorted(actual) == sorted(entry for entry in missing_fields if entry[1])


def test_file_ingestion_is_idempotent(spark, odd, odd_dir, stops, tmp_path):
    ingest = NewsFileIngest(spark, str(tmp_path))
    with suppress(Stopped):
        ingest.run(odd("news_files").where("file_id < 60"))
    retry_until_complete(stops, lambda: ingest.run(odd("news_files")))
    assert_same_rows(
        ingest.headlines.read(), run_duckdb_sql(news_sql.FILE_HEADLINES, odd_dir)
    )
    report = run_duckdb_sql(news_sql.FILE_REPORT, odd_dir).to_pandas()
    expected = {
        "missing_columns": (~report.file_ok).sum(),
        **report[["too_long", "bad_date"]].sum(),
    }
    assert (
        dict(ingest.quarantine.read().groupBy("reason").count().collect()) == expected
    )


def test_rerun_does_not_reparse_files(spark, odd, tmp_path):
    ingest = NewsFileIngest(spark, str(tmp_path))
    files = odd("news_files")
    ingest.run(files)
    ingest.run(
        files.withColumn(
            "csv_text", F.concat(F.raise_error("parsed again"), "csv_text")
        )
    )
    assert ingest.ledger.read().count() == files.count()


def test_each_text_is_scored_once(spark, odd, odd_dir, scorer, stops, tmp_path):
    feed = odd("headline_feed")
    store = ScoreStore(spark, str(tmp_path), scorer)
    early_headlines = feed.where("received_at < TIMESTAMP '2023-10-01T00:00:00Z'")
    with pytest.raises(Stopped):
        store.backfill(early_headlines)
    assert store.scores.read().isEmpty()
    store.backfill(early_headlines)
    store.backfill(feed)
    assert store.backfill(feed).isEmpty()
    assert_same_rows(
        store.with_uses(feed), run_duckdb_sql(sentiment_sql.SCORE_STORE, odd_dir)
    )


def test_every_bar_is_either_clean_or_quarantined(spark, odd, tmp_path):
    quarantine_df = split_price_bars(odd("price_bars"), str(tmp_path))
    clean_df = spark.read.parquet(str(tmp_path / "status=clean"))
    assert_same_rows(
        clean_df.select("bar_id").union(quarantine_df.select("bar_id")),
        odd("price_bars").select("bar_id"),
    )


def test_malformed_model_outputs_are_quarantined(spark, odd, odd_dir, tmp_path):
    convert_model_outputs(odd("headline_logits"), str(tmp_path))
    invalid_sql = """SELECT score_id FROM headline_logits
        WHERE (len(logits) = 3 AND isfinite(logits[1] + logits[2] + logits[3])) IS NOT true"""
    assert_same_rows(
        spark.read.parquet(str(tmp_path)).select("score_id"),
        run_duckdb_sql(invalid_sql, odd_dir),
    )
