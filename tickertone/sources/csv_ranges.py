"""Split large CSV files into records in parallel, even when quoted cells contain line breaks.

A task that starts mid-file cannot know whether it is inside a quoted cell. The first pass therefore parses each byte
range under both assumptions and keeps only a summary of each. A prefix scan of quote parity over the summaries gives
each range's actual starting state and record offset. The second pass then emits complete, numbered records without a
shuffle; only records that cross a range boundary are reassembled from the fragments in the summaries.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tickertone.sources.files import escape_glob
from tickertone.sources.splits import scan_with_fixed_splits
from tickertone.sources.workspace import materialize

GUESSED_PIECE_BYTES = 1 << 16
"""Maximum fragment size kept by the first pass. Under the wrong quote state, an entire range can look like a fragment
of one record. The few ranges that really contain a longer fragment are read again."""

_RANGE_KEYS = ["file", "start"]
_FRAGMENTS_TYPE = pa.list_(pa.struct({"record": pa.int64(), "text": pa.binary()}))
_PARSE_RESULTS_TYPE = pa.list_(
    pa.struct(
        {"ends_open": pa.bool_(), "records": pa.int64(), "pieces": _FRAGMENTS_TYPE}
    )
)
_SUMMARY_SCHEMA = pa.schema(
    {"file": pa.string(), "start": pa.int64(), "readings": _PARSE_RESULTS_TYPE}
)
_RECORDS_SCHEMA = pa.schema(
    {"file": pa.string(), "record_no": pa.int64(), "record": pa.binary()}
)

# As in Spark's parser, an opening quote must start the cell, so the quote in an unquoted 5" disk is literal.
_QUOTED_TEXT_PATTERN = r'(?:[^"]|"")*'
_FIELD_END_PATTERN = r'(?:[^",][^,]*)?,'
_UNCLOSED_QUOTE_PATTERN = (
    rf'(?:(?:"{_QUOTED_TEXT_PATTERN}")?{_FIELD_END_PATTERN})*"{_QUOTED_TEXT_PATTERN}'
)
_OPENS = rf"\A{_UNCLOSED_QUOTE_PATTERN}\z"
_STAYS_OPEN = (
    rf'\A{_QUOTED_TEXT_PATTERN}(?:"{_FIELD_END_PATTERN}{_UNCLOSED_QUOTE_PATTERN})?\z'
)


class FileRecords(NamedTuple):
    """Raw records and per-file counts, excluding headers and empty lines. ``records`` has the columns ``file``,
    ``record_no`` (1-based) and ``record`` (raw text); ``counts`` has ``file`` and ``records``.
    """

    records: DataFrame
    counts: DataFrame


def read_records_by_range(
    spark: SparkSession, files: Sequence[str], line_end: str, range_bytes: int
) -> FileRecords:
    """Read raw records, splitting each file across tasks in ranges of ``range_bytes``."""
    separator = line_end[-1]
    lines_df = scan_with_fixed_splits(
        spark, range_bytes, partial(_scan_lines, files, separator)
    )
    summaries_df = _summarize_ranges(
        lines_df.withColumn("starts_open", F.lit(None).cast("boolean")),
        separator,
        GUESSED_PIECE_BYTES,
    )
    ranges_df = materialize(_prefix_scan(summaries_df), "csv-ranges")

    def get_range_lines(selected_ranges_df: DataFrame) -> DataFrame:
        # Safe to broadcast: one small row per input split is less than Spark holds to plan the scan.
        return lines_df.join(
            F.broadcast(
                selected_ranges_df.select(*_RANGE_KEYS, "starts_open", "records_before")
            ),
            _RANGE_KEYS,
        )

    has_oversized_fragment = F.exists(
        "pieces", lambda fragment: fragment["text"].isNull()
    )
    fragments_df = ranges_df.where(~has_oversized_fragment)
    oversized_df = ranges_df.where(has_oversized_fragment)
    if not oversized_df.isEmpty():
        reread_df = _summarize_ranges(
            get_range_lines(oversized_df), separator, math.inf
        ).selectExpr(*_RANGE_KEYS, "readings[0].pieces AS pieces")
        fragments_df = fragments_df.unionByName(
            oversized_df.drop("pieces").join(reread_df, _RANGE_KEYS)
        )

    records = _assemble_records_within_ranges(
        get_range_lines(ranges_df), separator
    ).unionByName(_merge_boundary_fragments(fragments_df, separator))
    return FileRecords(
        _drop_header(records),
        ranges_df.groupBy("file").agg((F.sum("records") - 1).alias("records")),
    )


def read_whole_file_records(
    spark: SparkSession, files: Sequence[str], line_end: str, largest_bytes: int
) -> DataFrame:
    """Read ``FileRecords.records`` in a single pass, for files that are unsplittable or at most ``largest_bytes``."""
    separator = line_end[-1]
    lines_df = scan_with_fixed_splits(
        spark, largest_bytes, partial(_scan_lines, files, separator), packed=True
    )

    def assemble_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for metadata, chunks in _ranges(batches):
            if metadata["start"]:
                raise OSError(f"{metadata['file']} has grown since it was measured")
            parser = _RangeParser(False, separator, math.inf)
            for records in map(parser.feed, chunks):
                yield _build_numbered_batch(metadata["file"], records, parser.records)
            for _, unterminated_record in parser.finish()[2]:
                yield _build_numbered_batch(
                    metadata["file"],
                    pa.array([unterminated_record], pa.binary()),
                    parser.records,
                )

    return _drop_header(
        lines_df.mapInArrow(assemble_records, from_arrow_schema(_RECORDS_SCHEMA))
    )


def _scan_lines(files: Sequence[str], separator: str, spark: SparkSession) -> DataFrame:
    text_df = spark.read.text(list(map(escape_glob, files)), lineSep=separator)
    return text_df.selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS start",
        "binary(value)",
    )


def _drop_header(records: DataFrame) -> DataFrame:
    strip_cr_sql = (
        "IF(endswith(record, X'0D'), substring(record, 1, length(record) - 1), record)"
    )
    return records.where("record_no > 0").selectExpr(
        "file", "record_no", f"string({strip_cr_sql}) AS record"
    )


def _build_numbered_batch(
    file: str, records: pa.BinaryArray, next_record_no: int
) -> pa.RecordBatch:
    record_numbers = np.arange(next_record_no - len(records), next_record_no)
    return pa.record_batch(
        [pa.repeat(file, len(records)), record_numbers, records], schema=_RECORDS_SCHEMA
    )


def _prefix_scan(summaries_df: DataFrame) -> DataFrame:
    """Resolve each range's ``starts_open`` state, select the matching parse result and compute ``records_before``.

    A range preserves the quote parity, flips it, or ends in the same state either way, which resets the flip count.
    """
    preceding_window = (
        Window.partitionBy("file")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    if_closed = F.col("readings")[0]
    if_open = F.col("readings")[1]
    flips_at_reset = F.max(
        F.when(if_closed["ends_open"] == if_open["ends_open"], F.col("flips"))
    ).over(preceding_window)
    return (
        summaries_df.withColumn(
            "flips", F.count_if(if_closed["ends_open"]).over(preceding_window)
        )
        .withColumn(
            "starts_open",
            (F.col("flips") - F.coalesce(flips_at_reset, F.lit(0))) % 2 == 1,
        )
        .withColumn(
            "reading", F.when(F.col("starts_open"), if_open).otherwise(if_closed)
        )
        .select(*_RANGE_KEYS, "starts_open", "reading.records", "reading.pieces")
        .withColumn(
            "records_before",
            F.coalesce(F.sum("records").over(preceding_window), F.lit(0)),
        )
    )


def _summarize_ranges(
    lines_df: DataFrame, separator: str, max_fragment_bytes: float
) -> DataFrame:
    """Return each range's parse result for its ``starts_open`` state, or for both states if that is null."""

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for metadata, chunks in _ranges(batches):
            start_states = (
                (False, True)
                if metadata["starts_open"] is None
                else (metadata["starts_open"],)
            )
            parsers = [
                _RangeParser(starts_open, separator, max_fragment_bytes)
                for starts_open in start_states
            ]
            for chunk in chunks:
                for parser in parsers:
                    parser.feed(chunk)
            yield pa.RecordBatch.from_pylist(
                [{**metadata, "readings": [p.finish() for p in parsers]}],
                _SUMMARY_SCHEMA,
            )

    return lines_df.mapInArrow(summarize, from_arrow_schema(_SUMMARY_SCHEMA))


def _assemble_records_within_ranges(lines_df: DataFrame, separator: str) -> DataFrame:
    def assemble_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for metadata, chunks in _ranges(batches):
            parser = _RangeParser(metadata["starts_open"], separator, math.inf)
            for records in map(parser.feed, chunks):
                yield _build_numbered_batch(
                    metadata["file"],
                    records,
                    metadata["records_before"] + parser.records,
                )

    return lines_df.mapInArrow(assemble_records, from_arrow_schema(_RECORDS_SCHEMA))


def _merge_boundary_fragments(ranges_df: DataFrame, separator: str) -> DataFrame:
    sorted_fragments = F.sort_array(
        F.collect_list(F.struct("start", F.col("text").cast("string").alias("text")))
    )["text"]
    return (
        ranges_df.select(*_RANGE_KEYS, "records_before", F.inline("pieces"))
        .groupBy("file", (F.col("records_before") + F.col("record")).alias("record_no"))
        .agg(F.array_join(sorted_fragments, separator).cast("binary").alias("record"))
    )


class _Lines(NamedTuple):
    """Consecutive lines, and whether each ends inside quotes if it starts outside (``opens``) or inside (``stays_open``)."""

    texts: pa.BinaryArray
    opens: np.ndarray
    stays_open: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Lines":
        masks = (
            pc.match_substring_regex(texts, pattern)
            for pattern in (_OPENS, _STAYS_OPEN)
        )
        return cls(
            texts.cast(pa.binary()),
            *(mask.to_numpy(zero_copy_only=False) for mask in masks),
        )

    def open_after(self, starts_open: bool) -> np.ndarray:
        """Return whether a quote is open after each line, using the same parity scan as ``_prefix_scan``."""
        flips = starts_open + np.cumsum(self.opens)
        flips_at_reset = np.maximum.accumulate(
            np.where(self.opens == self.stays_open, flips - self.opens, 0)
        )
        return (flips - flips_at_reset) % 2 == 1


class _RangeParser:
    """Assembles the lines of one range into records, given an assumed starting quote state.

    ``records`` counts the records that start in the range. Each fragment of a record that crosses a boundary is tagged
    with that record's 0-based index in the range; -1 marks the continuation of a record from an earlier range.
    """

    def __init__(self, starts_open: bool, separator: str, max_fragment_bytes: float):
        self.records = 0
        self._is_open = self._continues = starts_open
        self._separator = separator.encode()
        self._piece_bytes = max_fragment_bytes
        self._pieces = []
        self._waiting = []
        self._waiting_bytes = 0

    def feed(self, lines: _Lines) -> pa.BinaryArray:
        """Consume a chunk of lines and return the records that started in this range and end in the chunk."""
        offsets = np.append(0, np.flatnonzero(~lines.open_after(self._is_open)) + 1)
        records = self._joined(lines.texts, offsets)
        if self._is_open and len(records):
            self._wait(records[0].as_py())
            if self._continues:
                self._pieces.append((-1, self._take_waiting()))
                records, self._continues = records[1:], False
            else:
                records = pa.concat_arrays(
                    [pa.array([self._take_waiting()], pa.binary()), records[1:]]
                )
        self._is_open = bool(offsets[-1] < len(lines.texts))
        if self._is_open:
            self._wait(
                self._joined(lines.texts, [offsets[-1], len(lines.texts)])[0].as_py()
            )
        records = records.filter(pc.invert(pc.is_in(records, pa.array([b"", b"\r"]))))
        self.records += len(records)
        return records

    def finish(self) -> tuple[bool, int, list[tuple[int, bytes | None]]]:
        if self._is_open:
            self.records += not self._continues
            self._pieces.append((self.records - 1, self._take_waiting()))
        return self._is_open, self.records, self._pieces

    def _joined(self, texts: pa.BinaryArray, offsets: Sequence[int]) -> pa.BinaryArray:
        return pc.binary_join(pa.ListArray.from_arrays(offsets, texts), self._separator)

    def _wait(self, text: bytes) -> None:
        self._waiting_bytes += len(text)
        if self._waiting_bytes <= self._piece_bytes:
            self._waiting.append(text)

    def _take_waiting(self) -> bytes | None:
        text = (
            self._separator.join(self._waiting)
            if self._waiting_bytes <= self._piece_bytes
            else None
        )
        self._waiting, self._waiting_bytes = [], 0
        return text


def _ranges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, Iterator[_Lines]]]:
    """Group a task's batches by byte range, yielding each range's metadata and its lines in chunks."""

    def split_batches_by_range() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            run_ends = {
                end
                for name in _RANGE_KEYS
                for end in pc.run_end_encode(batch[name]).run_ends.to_pylist()
            }
            yield from (
                batch[start:end] for start, end in pairwise([0, *sorted(run_ends)])
            )

    for metadata, chunks in groupby(
        split_batches_by_range(),
        key=lambda chunk: chunk[:1].drop_columns("value").to_pylist()[0],
    ):
        yield metadata, (_Lines.of(chunk["value"]) for chunk in chunks)
