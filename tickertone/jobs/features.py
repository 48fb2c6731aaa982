"""Jobs that build a feature file from raw news and prices, and train a model on it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.jobs.inputs import read_bars, read_sorted_features, read_news
from tickertone.jobs.price_archive import PriceArchive
from tickertone.jobs.training import validate_and_train
from tickertone.operators.features import build_feature_table
from tickertone.operators.point_in_time import (
    build_bar_versions,
    build_point_in_time_features,
)
from tickertone.operators.sentiment import Scorer
from tickertone.operators.series import DAILY
from tickertone.schemas import FEATURE_ROWS
from tickertone.sources.csv_files import (
    SINGLE_INSTRUMENT_HEADERS,
    get_source_headers,
    read_numbered_csv,
    write_csv,
)
from tickertone.sources.outputs import require_no_path_overlap
from tickertone.sources.tables import repartition_if_needed
from tickertone.sources.workspace import staged


def build_features(
    spark: SparkSession,
    news_path: str,
    price_path: str,
    scorer: Scorer,
    feature_path: str,
    symbol: str | None = None,
    in_order: bool = False,
) -> DataFrame:
    """Write the feature table as CSV, overwriting existing output, and return it as written.

    Each file is sorted by symbol and date. ``in_order`` sorts globally, in file name order, at the cost of a shuffle.
    If neither input has a ``symbol`` column and no symbol is given, the data is treated as a single instrument. The
    output then has no symbol column, uses ``SINGLE_INSTRUMENT_HEADERS`` and is always globally sorted.
    """
    require_no_path_overlap(spark, feature_path, news_path, price_path)
    news = repartition_if_needed(read_news(spark, news_path, symbol), "row_id")
    bars = read_bars(spark, price_path, symbol, news)
    if "symbol" in (*news.columns, *bars.columns):
        return _write_features(
            build_feature_table(news, bars, scorer), feature_path, in_order
        )
    features = build_feature_table(
        _with_placeholder_symbol(news, "news_date"),
        _with_placeholder_symbol(bars, "trade_date"),
        scorer,
    )
    return write_csv(
        features.drop("symbol").orderBy("trade_date"),
        feature_path,
        SINGLE_INSTRUMENT_HEADERS,
    )


def build_features_as_known(
    spark: SparkSession,
    news_path: str,
    price_path: str,
    scorer: Scorer,
    feature_path: str,
    symbol: str | None = None,
    in_order: bool = False,
) -> DataFrame:
    """Like ``build_features``, but point-in-time: each row uses only data received by its date, with all earlier bars.

    Both inputs need ``received_at``, and the prices must include every version of each bar, even superseded ones.
    """
    require_no_path_overlap(spark, feature_path, news_path, price_path)
    if PriceArchive(spark, price_path).exists():
        raise ValueError(f"{price_path} is an archive, which keeps no superseded bars")
    news = repartition_if_needed(read_news(spark, news_path, symbol), "row_id")
    with staged(
        build_bar_versions(read_bars(spark, price_path, symbol), news)
    ) as bar_versions:
        return _write_features(
            build_point_in_time_features(news, bar_versions, scorer),
            feature_path,
            in_order,
        )


def export_sorted_features(
    spark: SparkSession, feature_path: str, output_path: str
) -> DataFrame:
    """Export all features as CSV files, globally sorted by symbol, date and load order when read in file name order.

    Returns the written records with their ``record_no`` and ``file_no``. The output is range-partitioned on the sort
    keys, so a hot symbol spans several files.
    """
    require_no_path_overlap(spark, output_path, feature_path)
    features = read_sorted_features(spark, feature_path, ["trade_date"])
    write_csv(features, output_path, get_source_headers(features))
    return read_numbered_csv(spark, output_path, FEATURE_ROWS, ["trade_date"])


def build_and_train(
    spark: SparkSession,
    news_path: str,
    price_path: str,
    scorer: Scorer,
    feature_path: str,
    model_path: str,
    symbol: str | None = None,
    in_order: bool = False,
) -> DataFrame:
    """Run the main pipeline: write the feature table, validate and train on it, and return one summary row per fold."""
    features = build_features(
        spark, news_path, price_path, scorer, feature_path, symbol, in_order
    )
    report = validate_and_train(features, model_path)
    totals = report.filter(F.col("class_name") == "macro").select(
        "fold", F.col("support").alias("test_rows")
    )
    return (
        report.filter(F.col("class_name") == "up")
        .join(totals, "fold")
        .withColumns(
            {
                "feature_count": F.lit(features.count()).cast("bigint"),
                "test_up": F.col("support"),
            }
        )
        .select(
            "fold",
            "feature_count",
            "test_start",
            "test_end",
            "train_rows",
            "test_rows",
            "test_up",
            "accuracy",
        )
    )


def _write_features(features: DataFrame, path: str, in_order: bool) -> DataFrame:
    return write_csv(
        (features.orderBy if in_order else features.sortWithinPartitions)(
            *DAILY.columns
        ),
        path,
    )


def _with_placeholder_symbol(df: DataFrame, date_column: str) -> DataFrame:
    """Add an empty symbol to all dated rows. Catalyst would constant-fold a literal, leaving no join key."""
    return df.withColumn("symbol", F.substring(F.col(date_column).cast("string"), 1, 0))
