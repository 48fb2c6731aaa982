"""Incremental job that updates predictions from incoming news files and vendor responses and reports signal changes."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.concurrency import run_concurrently
from tickertone.jobs.inputs import read_bars, read_downloads, read_news, read_news_files
from tickertone.models.store import load_model
from tickertone.models.trees import SCORING_DECIMALS, TreeModel, with_predictions
from tickertone.operators.features import build_daily_features
from tickertone.operators.news_files import parse_files, extract_wide_news
from tickertone.operators.prices import (
    get_latest_bars,
    extract_downloaded_bars,
    upsert_bars,
    find_rejected_downloads,
)
from tickertone.operators.sentiment import (
    Scorer,
    merge_daily_aggregates,
    sentiment_by_day,
)
from tickertone.operators.series import DAILY
from tickertone.sources.outputs import require_no_path_overlap
from tickertone.sources.releases import Release, ReleaseStore
from tickertone.sources.tables import repartition_if_needed
from tickertone.sources.workspace import staged, staged_together

PREDICTIONS = "predictions"
SIGNAL_CHANGES = "signal_changes"
QUARANTINE = "quarantine"


class UpdatePaths(NamedTuple):
    """Paths to the historical wide-format news and daily bars, the incoming data, and the direction model."""

    news: str
    prices: str
    news_files: str
    downloads: str
    model: str


def apply_deliveries(
    spark: SparkSession, paths: UpdatePaths, scorer: Scorer, output_path: str
) -> Release:
    """Publish the updated features with predictions (as CSV), the signal changes, and the quarantined records.

    The three tables form one release at ``output_path``, which replaces the previous release only after all are
    written. Historical data is never modified, so the job is idempotent. Each file is parsed once and each headline
    is scored once. Instruments with no accepted new data keep their rows without being recomputed.
    """
    require_no_path_overlap(spark, output_path, *paths)
    news = repartition_if_needed(read_news(spark, paths.news), "row_id")
    news_files = repartition_if_needed(
        read_news_files(spark, paths.news_files), "file_id"
    )
    bars = get_latest_bars(read_bars(spark, paths.prices), keep=["received_at"])
    downloads = read_downloads(spark, paths.downloads)
    model = load_model(spark, paths.model)

    with staged_together(
        sentiment_by_day(news, scorer),
        parse_files(news_files),
        extract_downloaded_bars(downloads),
    ) as tables:
        old_sentiment, parsed_records, new_bars = tables
        incoming_sentiment = sentiment_by_day(extract_wide_news(parsed_records), scorer)
        with staged_together(
            _build_predictions(old_sentiment, bars, model), incoming_sentiment
        ) as (old_predictions, new_sentiment):
            affected_symbols = (
                new_sentiment.select("symbol")
                .union(new_bars.select("symbol"))
                .distinct()
            )

            # The merge keeps the label with the lowest row_id, so historical labels take precedence.
            affected_history = old_sentiment.join(
                affected_symbols, "symbol", "left_semi"
            ).withColumn("row_id", F.lit(0))
            days = merge_daily_aggregates(
                affected_history.unionByName(
                    new_sentiment.withColumn("row_id", F.lit(1))
                )
            )
            recomputed = _build_predictions(
                days,
                upsert_bars(
                    bars.join(affected_symbols, "symbol", "left_semi"), new_bars
                ),
                model,
            )
            new_predictions = recomputed.unionByName(
                old_predictions.join(affected_symbols, "symbol", "left_anti")
            )

            store = ReleaseStore(spark, output_path)
            draft = store.draft()
            with staged(
                new_predictions.sortWithinPartitions(*DAILY.columns)
            ) as new_predictions:
                run_concurrently(
                    spark,
                    lambda: draft.write(PREDICTIONS, new_predictions, as_csv=True),
                    lambda: draft.write(
                        SIGNAL_CHANGES, signal_changes(old_predictions, new_predictions)
                    ),
                    lambda: draft.write(
                        QUARANTINE, _union_rejects(parsed_records, downloads)
                    ),
                )
    return store.read(draft.publish())


def signal_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare two sets of predictions by instrument and day.

    Each signal is classified as ``added``, ``withdrawn``, ``flipped`` or ``kept``.
    """
    old_signals = old.selectExpr(
        *DAILY.columns, "pred_prob AS old_prob", "pred_label AS old_label"
    )
    change_type = (
        F.when(F.isnull("old_label"), "added")
        .when(F.isnull("pred_label"), "withdrawn")
        .when(F.col("pred_label") != F.col("old_label"), "flipped")
        .otherwise("kept")
    )
    columns = [*DAILY.columns, "label", "headline_count", "close_price", "old_prob"]
    joined = new.join(old_signals, DAILY.columns, "full")
    return joined.select(
        *columns,
        F.col("pred_prob").alias("new_prob"),
        change_type.alias("signal_change")
    )


def _build_predictions(days: DataFrame, bars: DataFrame, model: TreeModel) -> DataFrame:
    return with_predictions(
        build_daily_features(days, bars, days), model, SCORING_DECIMALS
    )


def _union_rejects(parsed_records: DataFrame, downloads: DataFrame) -> DataFrame:
    rejected_records = parsed_records.filter(F.isnotnull("reason")).select(
        "file_id", "record_no", "symbol", "reason", "detail"
    )
    rejected_downloads = find_rejected_downloads(downloads).selectExpr(
        "download_id",
        "symbol",
        "'missing_fields' AS reason",
        "array_join(missing_fields, ',') AS detail",
    )
    return rejected_records.unionByName(rejected_downloads, allowMissingColumns=True)
