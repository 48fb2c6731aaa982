"""Overwrite job output without exposing partial results to readers.

In a release store, the output is committed as a new release through its manifest, and in-flight scans are unaffected.
Any other path is a plain folder that any tool can read, and is swapped in using renames.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from urllib.parse import quote, unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession

from tickertone.sources.files import (
    count_matches,
    exists,
    get_fs_and_path,
    move,
    qualify_path,
)
from tickertone.sources.manifests import ReleaseLog

BACKUP_SUFFIX = "_replaced"
"""Sibling folder that stores previous versions of an output. It is never read, so its entries can be expired freely."""

DEFAULT_TABLE = "rows"
"""Table name of a job's output within a release."""


@contextmanager
def replacing(path: str, rows: DataFrame, as_csv: bool) -> Iterator[str]:
    """Yield a staging folder to write ``rows`` to, and commit it as the output at ``path`` if the block succeeds.

    The previous output stays readable until the commit, when a plain folder is moved to ``BACKUP_SUFFIX``. A plain folder
    is rejected if it contains input files of ``rows`` or, to guard against mistyped paths, anything but previous output.
    """
    spark = rows.sparkSession
    log = ReleaseLog(spark, path)
    if log.exists():
        if log.numbers() and list(log.manifest(log.current())["tables"]) != [
            DEFAULT_TABLE
        ]:
            raise FileExistsError(
                f"{path} holds releases of other tables and will not be replaced"
            )
        draft = log.new_draft()
        yield f"{draft}/{DEFAULT_TABLE}"
        log.commit(
            draft, {DEFAULT_TABLE: {"csv": as_csv, "schema": rows.schema.jsonValue()}}
        )
        return

    _require_replaceable(path, rows)
    parent, name = _parent_and_name(spark, path)
    draft = f"{parent}/_draft-{_make_unique_name(name)}"
    try:
        yield draft
        _replace_output(spark, draft, path)
    finally:
        file_system, draft_path = get_fs_and_path(spark, draft)
        file_system.delete(draft_path, True)


def resolve_output_path(spark: SparkSession, path: str) -> str:
    """Resolve an output path to its current physical location. Other paths are returned unchanged."""
    parent, name = _parent_and_name(spark, path)
    log, table = (
        (ReleaseLog(spark, path), None)
        if exists(spark, path)
        else (ReleaseLog(spark, parent), name)
    )
    if log.exists():
        return log.folder(log.manifest(log.current()), table)
    return (
        _outgoing(spark, path)
        if table and exists(spark, _outgoing(spark, path))
        else path
    )


def require_no_path_overlap(
    spark: SparkSession, output_path: str, *input_paths: str
) -> None:
    """Raise ``FileExistsError`` if the output path equals, contains or is nested under any input path."""
    output_prefix = _folder_prefix(spark, output_path)
    for path in input_paths:
        input_prefix = _folder_prefix(spark, path)
        if input_prefix.startswith(output_prefix) or output_prefix.startswith(
            input_prefix
        ):
            raise FileExistsError(
                f"{output_path} overlaps the input {path} and will not be written"
            )


def _require_replaceable(path: str, rows: DataFrame) -> None:
    spark = rows.sparkSession
    file_system, target = get_fs_and_path(spark, path)
    if ReleaseLog(spark, _parent_and_name(spark, path)[0]).exists():
        raise FileExistsError(
            f"{path} lies in a release store, whose tables are only replaced together"
        )
    if file_system.exists(target):
        if len(file_system.listStatus(target)) > count_matches(
            spark, path, "{part-*,_*,*=*}"
        ):
            raise FileExistsError(
                f"{path} holds something other than earlier output and will not be replaced"
            )
        output_prefix = _folder_prefix(spark, path)
        if any(
            _normalize_uri(file).startswith(output_prefix) for file in rows.inputFiles()
        ):
            raise FileExistsError(
                f"{path} holds input of this job and will not be replaced"
            )


def _replace_output(spark: SparkSession, draft: str, path: str) -> None:
    """Swap ``draft`` into ``path``. Mid-swap, readers and the next run find the previous output under ``_outgoing``."""
    (parent, name), outgoing_path = _parent_and_name(spark, path), _outgoing(
        spark, path
    )

    def archive_or_restore() -> None:
        if exists(spark, outgoing_path):
            move(
                spark,
                outgoing_path,
                (
                    f"{parent}/{BACKUP_SUFFIX}/{_make_unique_name(name)}"
                    if exists(spark, path)
                    else path
                ),
            )

    archive_or_restore()
    try:
        if exists(spark, path):
            move(spark, path, outgoing_path)
        move(spark, draft, path)
    finally:
        archive_or_restore()


def _outgoing(spark: SparkSession, path: str) -> str:
    return "{}/_outgoing/{}".format(*_parent_and_name(spark, path))


def _make_unique_name(name: str) -> str:
    return f"{name}-{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def _parent_and_name(spark: SparkSession, path: str) -> tuple[str, str]:
    parent, _, name = qualify_path(spark, path).rpartition("/")
    return f"{parent}/.", name


def _folder_prefix(spark: SparkSession, path: str) -> str:
    return (
        _normalize_uri(quote(qualify_path(spark, path), safe=":/@")).rstrip("/") + "/"
    )


def _normalize_uri(uri: str) -> str:
    parts = urlsplit(uri)
    return parts.netloc + unquote(parts.path)
