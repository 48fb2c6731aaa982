"""Staging and checkpoint folders on shared storage that survives executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickertone.concurrency import run_concurrently
from tickertone.sources.files import get_fs_and_path

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only a local session may leave it unset."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or context.getCheckpointDir()
    if folder:
        if not context.getCheckpointDir():
            context.setCheckpointDir(folder)
        return folder
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise ValueError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tickertone-"))
    return context.getCheckpointDir()


def new_staging_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary folder on shared storage and delete it on exit."""
    folder = new_staging_path(spark, "scratch")
    file_system, hadoop_path = get_fs_and_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        file_system.delete(hadoop_path, True)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write rows to the checkpoint directory and read them back, freezing their content and truncating lineage."""
    return _materialize(rows, new_staging_path(rows.sparkSession, purpose))


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize an expensive DataFrame for reuse within the block. Its files are deleted on exit."""
    with scratch_folder(rows.sparkSession) as folder:
        yield _materialize(rows, f"{folder}/rows")


@contextmanager
def staged_together(*tables: DataFrame) -> Iterator[list[DataFrame]]:
    """Like ``staged``, but materialize several independent DataFrames concurrently."""
    spark = tables[0].sparkSession
    with scratch_folder(spark) as folder:
        yield run_concurrently(
            spark,
            *[
                partial(_materialize, rows, f"{folder}/{i}")
                for i, rows in enumerate(tables)
            ],
        )


class RollingCheckpoint(ExitStack):
    """Checkpoints a chain of DataFrames, each derived from the previous one, keeping only the latest until exit."""

    def pass_on(self, rows: DataFrame) -> DataFrame:
        with self.pop_all():
            return self.enter_context(staged(rows))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame and unpersist it on exit. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _materialize(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
