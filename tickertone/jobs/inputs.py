"""Readers for job inputs. Paths ending in ``.parquet`` are read as Parquet, and all others as CSV with a header.

Single-instrument files need no ``symbol`` column. A ``symbol`` argument adds the column if it is missing, and otherwise
filters on it. If there is no load sequence column, load order is derived from the file path and then from the row's
position within the file.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.jobs.price_archive import PriceArchive
from tickertone.models.lexicon import MAX_TOKENS, LexiconScorer
from tickertone.operators.vendor_json import parse_responses
from tickertone.schemas import (
    FEATURE_ROWS,
    NEWS_DAYS,
    NEWS_FILES,
    OHLCV,
    PREDICTION_ROWS,
    PRICE_BARS,
    PRICE_DOWNLOADS,
    SLOTS,
    TOKEN_WEIGHTS,
)
from tickertone.sources.splits import MIN_CHEAP_SCAN_SPLIT_BYTES
from tickertone.sources.tables import read_files

NEWS_COLUMNS = ("news_date", "label", *SLOTS)

_read_numeric_files = partial(read_files, smallest_share=MIN_CHEAP_SCAN_SPLIT_BYTES)


def read_news(spark: SparkSession, path: str, symbol: str | None = None) -> DataFrame:
    return _with_symbol(
        read_files(spark, path, NEWS_DAYS, NEWS_COLUMNS, "row_id"), symbol
    )


def read_bars(
    spark: SparkSession,
    path: str,
    symbol: str | None = None,
    news: DataFrame | None = None,
) -> DataFrame:
    """Read daily bars from files or a price archive. If ``news`` is given, an archive is pruned to the months it spans."""
    if (archive := PriceArchive(spark, path)).exists():
        return _with_symbol(
            archive.read() if news is None else archive.around_news(news), symbol
        )
    return _with_symbol(
        _read_numeric_files(spark, path, PRICE_BARS, ["trade_date", *OHLCV], "bar_id"),
        symbol,
    )


def read_news_files(spark: SparkSession, path: str) -> DataFrame:
    return read_files(spark, path, NEWS_FILES, ["file_id", "symbol", "csv_text"])


def read_downloads(spark: SparkSession, path: str) -> DataFrame:
    """Read vendor responses, which contain either ``headings`` and ``bars`` or the raw JSON in ``body``."""
    downloads = read_files(
        spark,
        path,
        PRICE_DOWNLOADS,
        ["download_id", "symbol", "start_date", "end_date", "received_at"],
    )
    return parse_responses(downloads) if "body" in downloads.columns else downloads


def read_features(
    spark: SparkSession,
    path: str,
    required_columns: Sequence[str],
    load_number: str | None = None,
) -> DataFrame:
    return _read_numeric_files(spark, path, FEATURE_ROWS, required_columns, load_number)


def read_sorted_features(
    spark: SparkSession, path: str, required_columns: Sequence[str]
) -> DataFrame:
    """Read features sorted by ``symbol`` and ``trade_date``, where present, and then by load order."""
    features = _read_numeric_files(
        spark, path, FEATURE_ROWS, required_columns, "row_id"
    )
    sorted_features = features.orderBy(
        [
            name
            for name in ("symbol", "trade_date", "row_id")
            if name in features.columns
        ]
    )
    return (
        sorted_features
        if dict(features.dtypes)["row_id"] == FEATURE_ROWS["row_id"]
        else sorted_features.drop("row_id")
    )


def read_predictions(
    spark: SparkSession, path: str, keys: Sequence[str] = ()
) -> DataFrame:
    return _read_numeric_files(
        spark,
        path,
        PREDICTION_ROWS,
        [*keys, "trade_date", "day_return", "pred_label"],
        "row_id",
    )


def read_lexicon(spark: SparkSession, path: str) -> LexiconScorer:
    """Load a scorer from a table of token weights, using its saved ``max_tokens`` metadata if present."""
    weights = _read_numeric_files(spark, path, TOKEN_WEIGHTS, list(TOKEN_WEIGHTS))
    return LexiconScorer(
        weights, weights.schema["token"].metadata.get("max_tokens", MAX_TOKENS)
    )


def _with_symbol(df: DataFrame, symbol: str | None) -> DataFrame:
    if symbol is None:
        return df
    if "symbol" in df.columns:
        return df.filter(F.col("symbol") == symbol)
    return df.withColumn("symbol", F.lit(symbol))
