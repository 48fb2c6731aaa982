"""File utilities built on the Hadoop FileSystem API, so they work on any storage that Spark can read."""

import os
import re
import uuid
from contextlib import closing

from py4j.java_gateway import is_instance_of
from pyspark.sql import SparkSession

_FIRST_READ_BYTES = 4096
_FIRST_RECORD_PATTERN = re.compile(
    r'(?:\s*[\r\n])?([^"\r\n]*(?:"[^"]*"?[^"\r\n]*)*)(\r\n?|\n)?'
)


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, hadoop_path = get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = get_fs_and_path(spark, path)
    return file_system.isDirectory(hadoop_path)


def escape_glob(path: str) -> str:
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths under ``folder`` that match a glob pattern."""
    return [status.getPath().toString() for status in _glob(spark, folder, pattern)]


def count_matches(spark: SparkSession, folder: str, pattern: str) -> int:
    return len(_glob(spark, folder, pattern))


def size_in_bytes(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = get_fs_and_path(spark, path)
    return file_system.getFileStatus(hadoop_path).getLen()


def content_summary(spark: SparkSession, folder: str) -> dict[str, int]:
    file_system, hadoop_path = get_fs_and_path(spark, folder)
    summary = file_system.getContentSummary(hadoop_path)
    return {"files": summary.getFileCount(), "bytes": summary.getLength()}


def row_group_count(spark: SparkSession, path: str) -> int:
    """Return the number of row groups in a Parquet file, which caps its scan parallelism."""
    _, hadoop_path = get_fs_and_path(spark, path)
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    return (
        reader.readFooter(spark._jsc.hadoopConfiguration(), hadoop_path)
        .getBlocks()
        .size()
    )


def is_splittable(spark: SparkSession, path: str) -> bool:
    """Return whether a file is uncompressed or uses a splittable codec such as bzip2."""
    codec = _get_codec(spark, path)
    splittable_interface = "org.apache.hadoop.io.compress.SplittableCompressionCodec"
    return codec is None or is_instance_of(
        spark.sparkContext._gateway, codec, splittable_interface
    )


def read_first_record(spark: SparkSession, path: str) -> tuple[str, str]:
    """Return the first CSV record and its line ending without reading the whole file, which may be compressed."""
    file_system, hadoop_path = get_fs_and_path(spark, path)
    codec = _get_codec(spark, path)
    raw_stream = file_system.open(hadoop_path)
    buffer = b""
    with closing(
        codec.createInputStream(raw_stream) if codec else raw_stream
    ) as stream:
        while True:
            buffer += (chunk := stream.readNBytes(len(buffer) or _FIRST_READ_BYTES))
            text = buffer.decode("utf-8-sig", errors="replace")
            match = _FIRST_RECORD_PATTERN.match(text)
            if match.end() < len(text) or not chunk:
                return match[1], match[2] or "\n"


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    file_system, hadoop_path = get_fs_and_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def create_once(spark: SparkSession, path: str, text: str) -> bool:
    """Atomically create a file if it does not exist, and return whether it was created.

    Only one concurrent caller succeeds on local disks, HDFS and any file system with an atomic, non-overwriting
    rename. Object stores that implement rename as a copy are only safe for one caller at a time.
    """
    file_system, target = get_fs_and_path(spark, path)
    temp_path = get_fs_and_path(spark, f"{path}.{uuid.uuid4().hex}.pending")[1]
    try:
        with closing(file_system.create(temp_path)) as stream:
            stream.write(text.encode())
        if file_system.getUri().getScheme() == "file":
            # A local rename would overwrite an existing target, whereas a hard link fails.
            os.link(temp_path.toUri().getPath(), target.toUri().getPath())
        elif file_system.exists(target) or not file_system.rename(temp_path, target):
            raise (FileExistsError if file_system.exists(target) else OSError)(
                f"could not create {path}"
            )
        return True
    except FileExistsError:
        return False
    finally:
        file_system.delete(temp_path, False)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder to an unused path, creating parent folders as needed."""
    file_system, target_path = get_fs_and_path(spark, target)
    file_system.mkdirs(file_system.makeQualified(target_path).getParent())
    if not file_system.rename(get_fs_and_path(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


def _get_codec(spark: SparkSession, path: str):
    codec_factory = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )
    return codec_factory(spark._jsc.hadoopConfiguration()).getCodec(
        get_fs_and_path(spark, path)[1]
    )


def _glob(spark: SparkSession, folder: str, pattern: str):
    file_system, hadoop_path = get_fs_and_path(
        spark, f"{escape_glob(folder)}/{pattern}"
    )
    return file_system.globStatus(hadoop_path) or []
