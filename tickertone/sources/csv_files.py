"""Read and write CSV files with a header row, used for job inputs, outputs and exports."""

import csv
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickertone.functions.csv_text import split_csv_cells
from tickertone.functions.numeric import finite
from tickertone.functions.text import is_missing
from tickertone.schemas import (
    FEATURE_TABLE,
    SLOTS,
    MissingColumnsError,
    Schema,
    conform_to_schema,
    to_ddl,
    quoted,
    require_columns,
)
from tickertone.sources.csv_ranges import read_records_by_range, read_whole_file_records
from tickertone.sources.files import (
    count_matches,
    escape_glob,
    find,
    read_first_record,
    is_splittable,
    move,
    size_in_bytes,
)
from tickertone.sources.outputs import resolve_output_path, replacing
from tickertone.sources.splits import MIN_SPLIT_BYTES, compute_split_bytes

MULTI_LINE_SETTING = "spark.tickertone.csv.multiLine"
"""Set to false if no cell contains a line break. This saves one pass when splitting a large file across tasks."""

# Alternative column headers used by vendor files and single-instrument exports.
HEADER_ALIASES = {
    "news_date": ("Date", "date"),
    "trade_date": ("Date", "date"),
    "label": ("Label",),
    **{slot: (slot.capitalize(),) for slot in SLOTS},
    "open_price": ("Open",),
    "high_price": ("High",),
    "low_price": ("Low",),
    "close_price": ("Close",),
    "volume": ("Volume",),
    "day_return": ("Return",),
    "ema_10": ("EMA_10",),
    "sma_20": ("SMA_20",),
    "rsi_14": ("RSI_14",),
    "atr_14": ("ATR_14",),
    "volume_lag1": ("Volume_lag1",),
}

SINGLE_INSTRUMENT_HEADERS = {
    name: aliases[-1]
    for name, aliases in HEADER_ALIASES.items()
    if name in FEATURE_TABLE and name != "label"
}
"""Column headers for a feature file that has no symbol column."""

_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_TIME_FORMATS = {
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_FILE = "_file"
_NUMBER = "_number"
_RECORD = "_record"
_FAULT = "_fault"
_UNEVEN_RECORD = "_uneven_record"
# With a nullValue sentinel that never occurs in the data, an empty cell parses as null and "" as the empty string.
_PARSE_OPTIONS = {
    **_DIALECT,
    "nullValue": "\x00null\x00",
    "columnNameOfCorruptRecord": _UNEVEN_RECORD,
}
# Captures the numbers that vary between the part files of one Spark write, which all share a header.
_PART_FILE_PATTERN = re.compile(r"/part-(\d+)(-[0-9a-f-]{36}[.-]c)(\d+)(\.csv[^/]*)$")
_OVERLONG_PART_NUMBER_GLOB = f"{{part-{'[0-9]' * 6}*,part-*-c{'[0-9]' * 4}.csv*}}"
_HEADER_READERS = 32


class _Layout(NamedTuple):
    """Files that share a header and line ending. ``headings`` maps canonical column names to source headers."""

    headings: dict[str, str]
    line_end: str
    files: list[str]


def write_csv(
    rows: DataFrame, path: str, headings: Mapping[str, str] | None = None
) -> DataFrame:
    """Write a folder of CSV files, replacing any previous output, and return the written table.

    Nulls and non-finite numbers become empty cells; all other values round-trip exactly. Sort order is preserved when
    the files are read in name order. ``headings`` renames columns in the files only.
    """
    with replacing(path, rows, as_csv=True) as staging_path:
        write_csv_parts(rows.withColumnsRenamed(dict(headings or {})), staging_path)
    return read_csv_parts(
        rows.sparkSession, resolve_output_path(rows.sparkSession, path), rows.schema
    )


def write_csv_parts(rows: DataFrame, folder: str) -> None:
    """Write CSV part files to a new folder, in the format described by ``write_csv``."""
    finite_cols = {
        name: finite(name)
        for name, data_type in rows.dtypes
        if data_type in ("double", "float")
    }
    rows.withColumns(finite_cols).write.options(**_TIME_FORMATS, **_DIALECT).csv(
        folder, header=True, lineSep="\n"
    )
    zero_pad_part_numbers(rows.sparkSession, folder)


def zero_pad_part_numbers(spark: SparkSession, folder: str) -> None:
    """Re-pad part file numbers if any exceeds Spark's five- or three-digit padding, so that names sort in order."""
    if count_matches(spark, folder, _OVERLONG_PART_NUMBER_GLOB):
        for file in find(spark, folder, "part-*"):
            move(
                spark,
                file,
                _PART_FILE_PATTERN.sub(
                    lambda match: "/part-{:0>10}{}{:0>7}{}".format(*match.groups()),
                    file,
                ),
            )


def read_csv_parts(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the output of ``write_csv_parts``. Each task wrote its own files, so an unsplit read is equally parallel."""
    column_types = {field.name: field.dataType.simpleString() for field in schema}
    return conform_to_schema(
        _read_string_columns(spark, folder, schema.names, multiLine=True, lineSep="\n"),
        column_types,
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: Schema,
    required: Sequence[str],
    load_order_col: str | None = None,
    smallest_share: int = MIN_SPLIT_BYTES,
) -> DataFrame:
    """Read a CSV file or folder, resolving columns by name from each file's header.

    Spark's built-in reader applies one header to all files by position, which would silently swap columns.
    Schema columns come first, cast to their declared types; extra columns follow as strings. Missing trailing cells are
    null. A record with too many cells, or a cell that cannot be cast losslessly, fails the job with an error naming the
    file. A file may mix LF and CRLF line endings. Files selected by ``find_large_files`` are split across tasks, which
    does not affect the result.

    If no file contains ``load_order_col``, it is added as a sort key that orders rows by file and then by record.
    """
    path = resolve_output_path(spark, path)
    layouts = _detect_layouts(spark, path, schema, required)
    multi_line = spark.conf.get(MULTI_LINE_SETTING, "true").lower() != "false"
    multi_line_files = (
        [file for layout in layouts for file in layout.files] if multi_line else []
    )
    large_files, range_bytes = find_large_files(spark, multi_line_files, smallest_share)
    skip_load_order = load_order_col is None or any(
        load_order_col in layout.headings for layout in layouts
    )

    def apply_schema(
        raw_df: DataFrame, layout: _Layout, split_start: Column, record_no: Column
    ) -> DataFrame:
        sort_key = F.struct(
            _FILE, split_start.cast("bigint").alias("split"), record_no.alias("number")
        )
        return _cast_to_schema(
            raw_df,
            layout.headings,
            schema,
            [] if skip_load_order else [sort_key.alias(load_order_col)],
        )

    dfs = []
    for layout in layouts:
        whole_files = [file for file in layout.files if file not in large_files]
        # In multiLine mode Spark's reader needs one line ending per file, which only Spark-written files guarantee.
        if native_files := [
            escape_glob(file)
            for file in whole_files
            if not multi_line or _PART_FILE_PATTERN.search(file)
        ]:
            line_options = (
                {"multiLine": True, "lineSep": layout.line_end} if multi_line else {}
            )
            paths = (
                path
                if len(layouts) == 1 and len(native_files) == len(layout.files)
                else native_files
            )
            raw_df = _read_string_columns(
                spark, paths, [*layout.headings, _UNEVEN_RECORD], **line_options
            )
            raw_df = raw_df.withColumn(_FILE, F.col("_metadata.file_path"))
            dfs.append(
                apply_schema(
                    raw_df,
                    layout,
                    F.col("_metadata.file_block_start"),
                    F.monotonically_increasing_id(),
                )
            )
        if external_files := [
            file
            for file in whole_files
            if multi_line and not _PART_FILE_PATTERN.search(file)
        ]:
            raw_df = _parse_csv_records(
                read_whole_file_records(
                    spark, external_files, layout.line_end, 2 * range_bytes
                ),
                layout,
            )
            dfs.append(apply_schema(raw_df, layout, F.lit(0), F.col(_NUMBER)))
        if split_files := [file for file in layout.files if file in large_files]:
            raw_df = _parse_csv_records(
                read_records_by_range(
                    spark, split_files, layout.line_end, range_bytes
                ).records,
                layout,
            )
            dfs.append(apply_schema(raw_df, layout, F.lit(0), F.col(_NUMBER)))
    return _union_in_schema_order(dfs, schema)


def read_numbered_csv(
    spark: SparkSession,
    path: str,
    schema: Schema,
    required: Sequence[str],
    keep_faulty: bool = False,
) -> DataFrame:
    """Read like ``read_csv`` and number the records, ordered by file name and then by position in the file.

    ``record_no`` is consecutive from 1, and ``file_no`` numbers the files that contain records. Headers and empty
    lines are not counted. Source columns with either name are overwritten.

    With ``keep_faulty``, malformed records are kept instead of failing the job, with null for unparseable cells. A
    ``fault`` struct column holds the ``file``, the first ``reason`` and the raw ``record``; it is null for valid records.
    """
    layouts = _detect_layouts(spark, resolve_output_path(spark, path), schema, required)
    range_bytes = find_large_files(
        spark, [file for layout in layouts for file in layout.files]
    )[1]
    file_records = [
        read_records_by_range(spark, layout.files, layout.line_end, range_bytes)
        for layout in layouts
    ]
    dfs = [
        _cast_to_schema(
            _parse_csv_records(records_df, layout),
            layout.headings,
            schema,
            [F.col(_FILE), F.col(_NUMBER)],
            keep_faulty,
        )
        for layout, (records_df, _) in zip(layouts, file_records)
    ]
    # The global window and broadcast cover one small row per file, less than Spark holds to plan the scan.
    file_window = Window.orderBy("file")
    non_empty_files_df = reduce(
        DataFrame.union, [counts_df for _, counts_df in file_records]
    ).filter("records > 0")
    file_offsets_df = non_empty_files_df.select(
        F.col("file").alias(_FILE),
        F.row_number().over(file_window).alias("_file_no"),
        (F.sum("records").over(file_window) - F.col("records")).alias("_before"),
    )
    df = _union_in_schema_order(dfs, schema).join(F.broadcast(file_offsets_df), _FILE)
    position_cols = {
        "record_no": F.col("_before") + F.col(_NUMBER),
        "file_no": F.col("_file_no"),
    }
    df = df.withColumns(position_cols).drop(*file_offsets_df.columns, _NUMBER)
    return df.withColumn("fault", F.col(_FAULT)).drop(_FAULT) if keep_faulty else df


def get_source_headers(rows: DataFrame) -> dict[str, str]:
    """Return the original header of each column that ``read_csv`` renamed."""
    return {
        field.name: field.metadata["heading"]
        for field in rows.schema
        if "heading" in field.metadata
    }


def find_large_files(
    spark: SparkSession, files: Sequence[str], smallest_share: int = MIN_SPLIT_BYTES
) -> tuple[dict[str, int], int]:
    """Return the sizes of splittable files larger than twice the split size, and the split size in bytes.

    Among compressed files, only bzip2 is splittable. Spark writes with at least one part file per core are skipped.
    """
    parallelism = spark.sparkContext.defaultParallelism
    candidates = [
        file
        for group in _group_files_by_write(files)
        if len(group) < max(2, parallelism)
        for file in group
    ]
    with ThreadPoolExecutor(_HEADER_READERS) as pool:
        sizes = dict(
            zip(
                candidates,
                pool.map(lambda file: size_in_bytes(spark, file), candidates),
            )
        )
    split_bytes = compute_split_bytes(
        spark,
        sum(sizes.values()) if len(candidates) == len(files) else None,
        smallest_share,
    )
    return {
        file: size
        for file, size in sizes.items()
        if size > 2 * split_bytes and is_splittable(spark, file)
    }, split_bytes


def _group_files_by_write(files: Sequence[str]) -> list[list[str]]:
    files_by_write = defaultdict(list)
    for file in files:
        files_by_write[_PART_FILE_PATTERN.sub(r"/\2\4", file)].append(file)
    return list(files_by_write.values())


def _detect_layouts(
    spark: SparkSession, path: str, schema: Schema, required: Sequence[str]
) -> list[_Layout]:
    """Group files by header and line ending, skipping empty files. Only one file per Spark write is inspected."""
    file_groups = _group_files_by_write(
        sorted(map(unquote, spark.read.text(path).inputFiles()))
    )
    files_by_header = defaultdict(list)
    with ThreadPoolExecutor(_HEADER_READERS) as pool:
        for (record, line_end), files in zip(
            pool.map(lambda files: read_first_record(spark, files[0]), file_groups),
            file_groups,
        ):
            if record.strip():
                files_by_header[tuple(next(csv.reader([record]))), line_end] += files
    if not files_by_header:
        raise MissingColumnsError(path, list(required))

    layouts = []
    for (header, line_end), files in files_by_header.items():
        aliases = {
            alias: name
            for name in schema
            if name not in header
            for alias in HEADER_ALIASES.get(name, ())
        }
        headings = {}
        for position, heading in enumerate(header):
            name = aliases.get(heading, heading)
            headings[name if name and name not in headings else f"_c{position}"] = (
                heading
            )
        require_columns(headings, required, files[0])
        layouts.append(_Layout(headings, line_end, files))
    return layouts


def _read_string_columns(
    spark: SparkSession, paths: str | list[str], column_names: Sequence[str], **options
) -> DataFrame:
    # With column pruning enabled, the parser does not check the number of cells in a record.
    reader = spark.read.options(columnPruning=False, **options, **_PARSE_OPTIONS)
    return reader.csv(paths, to_ddl(dict.fromkeys(column_names, "string")), header=True)


def _parse_csv_records(records_df: DataFrame, layout: _Layout) -> DataFrame:
    """Parse raw records with ``from_csv``, temporarily escaping U+FFFF, which it treats as a line ending."""
    column_names = [*layout.headings, _UNEVEN_RECORD]
    escape_sql = "IF(_escaped, replace(replace(record, '\ufffe', '\ufffe0'), '\uffff', '\ufffe1'), record)"
    unescape_sql = "IF(_escaped, replace(replace({0}, '\ufffe1', '\uffff'), '\ufffe0', '\ufffe'), {0}) AS {0}"
    parsed = F.from_csv(
        F.expr(escape_sql),
        to_ddl(dict.fromkeys(column_names, "string")),
        _PARSE_OPTIONS,
    )
    lineage_cols = [
        F.col("file").alias(_FILE),
        F.col("record_no").alias(_NUMBER),
        F.col("record").alias(_RECORD),
    ]
    return (
        records_df.withColumn("_escaped", F.col("record").contains("\uffff"))
        # A single-element generator stops Catalyst from duplicating from_csv in every downstream filter.
        .select(*lineage_cols, "_escaped", F.inline(F.array(parsed))).selectExpr(
            _FILE,
            _NUMBER,
            _RECORD,
            *[unescape_sql.format(quoted(name)) for name in column_names],
        )
    )


def _union_in_schema_order(dfs: Sequence[DataFrame], schema: Schema) -> DataFrame:
    union_df = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
    column_names = dict.fromkeys(
        [*(name for name in schema if name in union_df.columns), *union_df.columns]
    )
    return union_df.selectExpr(*map(quoted, column_names))


def _cast_to_schema(
    raw_df: DataFrame,
    headings: Mapping[str, str],
    schema: Schema,
    extra_cols: Sequence[Column],
    keep_faulty: bool = False,
) -> DataFrame:
    def raise_file_error(*reason: Column | str) -> Column:
        return F.raise_error(F.concat_ws(": ", _FILE, *reason))

    columns = []
    cast_errors = []
    column_names = list(headings)
    for name, heading in headings.items():
        cell = quoted(name)
        data_type = schema.get(name, "string")
        # DataFrame libraries write integers as 1.0 when their column contains nulls.
        integer_sql = (
            f"IF(contains({cell}, '.'), regexp_replace({cell}, '[.]0* *$', ''), {cell})"
        )
        cast_sql = f"try_cast({integer_sql if data_type in ('int', 'bigint') else cell} AS {data_type})"
        cast_error = F.concat(F.lit(f"{name} must be {data_type}, not "), cell)
        cast_value = (
            F.expr(cast_sql)
            if keep_faulty
            else F.coalesce(F.expr(cast_sql), raise_file_error(cast_error))
        )
        column = (
            F.col(cell)
            if data_type == "string"
            else F.when(~is_missing(name), cast_value)
        )
        if keep_faulty and data_type != "string":
            cast_errors.append(
                F.when(~is_missing(name) & cast_value.isNull(), cast_error)
            )
        is_renamed = name in schema and name != heading
        columns.append(
            column.alias(name, metadata={"heading": heading} if is_renamed else None)
        )

    fills_every_column = F.isnotnull(quoted(column_names[-1])) | (
        F.size(split_csv_cells(F.col(_UNEVEN_RECORD))) > len(column_names)
    )
    has_extra_cells = F.isnotnull(_UNEVEN_RECORD) & fills_every_column
    extra_cells_error = "a record has more cells than the header"
    if keep_faulty:
        reason = F.coalesce(F.when(has_extra_cells, extra_cells_error), *cast_errors)
        fault = F.struct(
            F.col(_FILE).alias("file"),
            reason.alias("reason"),
            F.col(_RECORD).alias("record"),
        )
        return raw_df.select(
            *columns, *extra_cols, F.when(reason.isNotNull(), fault).alias(_FAULT)
        )
    is_valid = F.when(
        has_extra_cells, raise_file_error(F.lit(extra_cells_error), _UNEVEN_RECORD)
    ).otherwise(True)
    return raw_df.filter(is_valid).select(*columns, *extra_cols)
