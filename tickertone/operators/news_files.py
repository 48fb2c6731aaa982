"""Parse wide news delivered as whole CSV files in a column. Parsing requires no shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.functions.csv_text import (
    split_csv_cells,
    parse_csv_header,
    split_csv_records,
    unquote,
)
from tickertone.functions.dates import parse_strict_date
from tickertone.functions.text import clean_headline
from tickertone.schemas import SLOTS, require_columns

REQUIRED_HEADERS = ("Date", "Label", *(slot.capitalize() for slot in SLOTS))
_DATE, _LABEL, _FIRST_SLOT = 0, 1, 2

PARSED_RECORDS = {
    "file_id": "bigint",
    "symbol": "string",
    "record_no": "int",
    "news_date": "date",
    "label": "int",
    "slots": "array<string>",
    "reason": "string",
    "detail": "string",
}


def parse_files(files: DataFrame) -> DataFrame:
    """Return one row per file, with a null ``record_no``, plus one row per record of each accepted file.

    Accepted records hold their raw cells in ``slots``. Rejected records and files have a ``reason`` and a ``detail``:
    the record's text or the file's missing columns.
    """
    is_record = F.isnotnull("verdict")
    label = unquote(_get_required_cell(_LABEL))
    slots = F.transform(
        F.slice("positions", _FIRST_SLOT + 1, len(SLOTS)),
        lambda position: F.get("cells", position),
    )
    reason = F.when(~F.col("file_ok"), "missing_columns").otherwise(
        F.nullif("verdict", F.lit("accepted"))
    )
    detail = F.when(is_record, F.col("record")).otherwise(F.col("missing_columns"))
    records = _explode_records(_with_header(files)).filter(
        F.col("file_ok") | (F.coalesce("record_no", F.lit(0)) == 0)
    )
    return records.withColumns(
        {
            "record_no": F.when(is_record, F.col("record_no")),
            "label": F.when(
                F.col("file_ok"), F.when(label == "0", 0).when(label == "1", 1)
            ),
            "slots": F.when(F.col("verdict") == "accepted", slots),
            "reason": reason,
            "detail": F.when(reason.isNotNull(), detail),
        }
    ).select(*PARSED_RECORDS)


def extract_headlines(parsed: DataFrame) -> DataFrame:
    """Return one cleaned headline per slot of every accepted record."""
    return (
        parsed.select("*", F.posexplode("slots").alias("index", "cell"))
        .withColumns({"slot": F.col("index") + 1, "cell": unquote(F.col("cell"))})
        .withColumn("headline", clean_headline("cell"))
        .select(
            "file_id", "record_no", "slot", "symbol", "news_date", "label", "headline"
        )
    )


def extract_wide_news(parsed: DataFrame) -> DataFrame:
    """Return the accepted records as wide news, with a ``row_id`` that orders them by file and then by record."""
    slot_cols = [
        unquote(F.col("slots")[index]).alias(slot) for index, slot in enumerate(SLOTS)
    ]
    accepted = parsed.filter(F.isnotnull("slots"))
    return accepted.select(
        F.struct("file_id", "record_no").alias("row_id"),
        "symbol",
        "news_date",
        "label",
        *slot_cols
    )


def build_file_report(files: DataFrame) -> DataFrame:
    """Report whether each file can be loaded, its missing columns and, if loadable, its record counts by status."""
    status_counts = [
        F.when(F.col("file_ok"), F.count_if(F.col("verdict") == status)).alias(status)
        for status in ("too_long", "bad_date", "accepted")
    ]
    return (
        _explode_records(_with_header(files))
        .groupBy("file_id", "symbol", "file_ok", "missing_columns")
        .agg(F.count("verdict").alias("records"), *status_counts)
    )


def _with_header(files: DataFrame) -> DataFrame:
    """Add the header's ``width``, the 0-based ``positions`` of the required columns, and any ``missing_columns``."""
    require_columns(files, ["file_id", "symbol", "csv_text"], "news files")
    required = F.lit(list(REQUIRED_HEADERS))
    return (
        files.withColumn("header", parse_csv_header("csv_text"))
        .select(
            "file_id",
            "symbol",
            "csv_text",
            F.size("header").alias("width"),
            F.transform(
                required, lambda name: F.array_position("header", name).cast("int") - 1
            ).alias("positions"),
            F.array_join(F.array_except(required, "header"), ",").alias(
                "missing_columns"
            ),
        )
        .withColumn("file_ok", F.col("missing_columns") == "")
    )


def _explode_records(files: DataFrame) -> DataFrame:
    """Return one row per record with ``cells`` and ``verdict``. Headers and empty files get a null ``verdict``."""
    file_cols = [name for name in files.columns if name != "csv_text"]
    records = files.select(
        *file_cols,
        F.posexplode_outer(split_csv_records("csv_text")).alias("record_no", "record")
    )
    # A one-element explode prevents Catalyst from inlining the split into every downstream filter.
    tokenized = records.select(
        "*", F.explode(F.array(split_csv_cells(F.col("record")))).alias("cells")
    )
    status = (
        F.when(F.size("cells") > F.col("width"), "too_long")
        .when(F.isnull("news_date"), "bad_date")
        .otherwise("accepted")
    )
    return tokenized.withColumn(
        "news_date", parse_strict_date(unquote(_get_required_cell(_DATE)))
    ).withColumn("verdict", F.when(F.col("record_no") > 0, status))


def _get_required_cell(required_index: int) -> Column:
    return F.get("cells", F.get("positions", required_index))
