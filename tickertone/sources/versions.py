"""Versioned Parquet folders that become visible to readers only once committed.

Each write attempt uses a new folder and is committed by Spark's success marker, which is written last.
Nothing is ever overwritten, so zombie tasks from an aborted attempt cannot corrupt the next one.
"""

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from tickertone.sources.files import create_once, find, move, read_text

VERSION = "version"
ATTEMPT = "attempt"
ARCHIVE_FOLDER = "_retired"
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
_MARKER, _CLAIM = "/_SUCCESS", "/_CLAIM"


def list_committed_versions(spark: SparkSession, folder: str) -> dict[int, str]:
    """Return the path of each committed version, oldest first."""
    paths = [
        marker.removesuffix(_MARKER)
        for marker in find(spark, folder, f"{VERSION}=*/{ATTEMPT}=*{_MARKER}")
    ]
    return dict(
        sorted(
            (int(re.search(rf"=(\d+)/{ATTEMPT}=\w+$", path)[1]), path) for path in paths
        )
    )


def next_version(spark: SparkSession, folder: str) -> int:
    return max(list_committed_versions(spark, folder), default=0) + 1


def new_attempt_path(folder: str, version: int) -> str:
    """Return a unique attempt path for a version, to be written with ``SUCCESS_MARKER_OPTIONS``."""
    return f"{folder}/{VERSION}={version}/{ATTEMPT}={uuid.uuid4().hex}"


def write_version(
    rows: DataFrame, folder: str, version: int, partition_by: str | None = None
) -> str:
    """Write one version and return its path. A folder must have only one writer at a time."""
    path = new_attempt_path(folder, version)
    rows.write.options(**SUCCESS_MARKER_OPTIONS).parquet(path, partitionBy=partition_by)
    return path


def try_commit_version(
    rows: DataFrame, folder: str, version: int, partition_by: str | None = None
) -> bool:
    """Write a version and return whether this writer won the commit.

    Safe for concurrent writers wherever ``files.create_once`` is atomic. The first to finish claims the version. The
    others also create the winner's success marker, so a writer that fails right after its claim does not block them.
    """
    spark = rows.sparkSession
    path = new_attempt_path(folder, version)
    rows.write.options(**dict.fromkeys(SUCCESS_MARKER_OPTIONS, "false")).parquet(
        path, partitionBy=partition_by
    )
    version_path, _, attempt = path.rpartition("/")
    claim_acquired = create_once(spark, version_path + _CLAIM, attempt)
    create_once(
        spark, f"{version_path}/{read_text(spark, version_path + _CLAIM)}{_MARKER}", ""
    )
    return claim_acquired


def archive_versions(spark: SparkSession, folder: str, before: int) -> None:
    """Move versions below ``before`` to ``ARCHIVE_FOLDER``, which is never listed or read and is safe to purge."""
    for path in find(spark, folder, f"{VERSION}=*"):
        version = int(path.rpartition("=")[2])
        if version < before:
            move(spark, path, f"{folder}/{ARCHIVE_FOLDER}/{version}-{uuid.uuid4().hex}")
