"""Atomic, non-destructive replacement of output on any Hadoop file system.

A replaceable output is a directory of numbered versions. Each write creates a new version,
which supersedes the earlier ones as soon as it is committed. If a writer fails at any point,
readers still see the last committed table or model.
"""

from __future__ import annotations

import hashlib
import logging
from contextlib import closing
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

logger = logging.getLogger(__name__)

_SUCCESS_MARKER = "_SUCCESS"
_VERSION_DIGITS = 8
_VERSION_GLOB = "v" + "[0-9]" * _VERSION_DIGITS


class FileEntry(NamedTuple):
    """A file or directory, with its ``size`` in bytes."""

    path: str
    size: int
    is_folder: bool

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def find(spark: SparkSession, pattern: str) -> list[FileEntry]:
    """List the files and directories matching a path or glob pattern, sorted by path."""
    fs, path = _get_fs_and_path(spark, pattern)
    return sorted(
        FileEntry(status.getPath().toString(), status.getLen(), status.isDirectory())
        for status in fs.globStatus(path) or []
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether this exact path exists, without listing any directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory has a ``_SUCCESS`` marker."""
    return exists(spark, f"{folder}/{_SUCCESS_MARKER}")


def version_path(folder: str, version: int) -> str:
    """Return the path for the given version number."""
    return f"{folder}/v{version:0{_VERSION_DIGITS}d}"


def get_max_version_number(spark: SparkSession, folder: str) -> int:
    """Return the highest version number, committed or not, or 0 if there is none."""
    fs, pattern = _get_fs_and_path(spark, f"{folder}/{_VERSION_GLOB}")
    # Glob results are sorted, so only the last one is fetched from the JVM.
    statuses = fs.globStatus(pattern)
    return int(statuses[len(statuses) - 1].getPath().getName()[1:]) if statuses else 0


def get_committed_version_number(spark: SparkSession, folder: str, version: int) -> int:
    """Return the latest committed version number at or below ``version``, or 0 if there is none."""
    while version and not is_committed(spark, version_path(folder, version)):
        version -= 1
    return version


def get_latest_version_path(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest committed version, or None if there is none."""
    version = get_committed_version_number(
        spark, folder, get_max_version_number(spark, folder)
    )
    return version_path(folder, version) if version else None


def get_next_version_path(spark: SparkSession, folder: str) -> str:
    """Return the path for the next version. Uncommitted version numbers are not reused."""
    return version_path(folder, get_max_version_number(spark, folder) + 1)


def get_current_version(spark: SparkSession, path: str) -> FileEntry | None:
    """Return the latest committed version under ``path``, or None if there is none.

    Also accepts output from other tools: a plain file, or a directory with a ``_SUCCESS`` marker.
    """
    for entry in reversed(find(spark, get_latest_version_path(spark, path) or path)):
        if not entry.is_folder or is_committed(spark, entry.path):
            return entry
    return None


def require_current_path(spark: SparkSession, path: str) -> str:
    """Return the current version's path, raising ``FileNotFoundError`` if there is none."""
    if entry := get_current_version(spark, path):
        return entry.path
    raise FileNotFoundError(f"{path} is missing or half-written")


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a single small file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(content)


def read_first_line(spark: SparkSession, path: str) -> str:
    """Read the first line of a UTF-8 text file, decompressing it if needed."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    java_io = spark._jvm.java.io
    hadoop_conf = spark._jsc.hadoopConfiguration()
    codec_factory = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        hadoop_conf
    )
    stream = fs.open(hadoop_path)
    if codec := codec_factory.getCodec(hadoop_path):
        stream = codec.createInputStream(stream)
    with closing(
        java_io.BufferedReader(java_io.InputStreamReader(stream, "UTF-8"))
    ) as reader:
        return reader.readLine() or ""


def mark_committed(spark: SparkSession, folder: str) -> None:
    """Add a ``_SUCCESS`` marker to a directory that was not written by a single Spark job."""
    write_file(spark, f"{folder}/{_SUCCESS_MARKER}", b"")


def fingerprint(spark: SparkSession, *patterns: str) -> str:
    """Hash the path, size and modification time of all files under the given glob patterns."""
    paths = [entry.path for pattern in patterns for entry in find(spark, pattern)]
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(paths)
    )
    metadata_hash = xxhash64("path", "length", "modificationTime")
    return str(files_df.agg(bit_xor(metadata_hash)).first()[0])


def _source_marker_path(version_dir: str, source: str) -> str:
    return f"{version_dir}/_FROM_{hashlib.sha256(source.encode()).hexdigest()}"


def write_source_marker(spark: SparkSession, path: str, source: str) -> None:
    """Record the current version's provenance: input fingerprints, settings or any other text."""
    write_file(
        spark,
        _source_marker_path(require_current_path(spark, path), source),
        source.encode(),
    )


def is_up_to_date(spark: SparkSession, path: str, source: str) -> bool:
    """Return whether the current version was built from ``source`` and so needs no rebuild."""
    entry = get_current_version(spark, path)
    return entry is not None and exists(spark, _source_marker_path(entry.path, source))


def writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that creates the ``_SUCCESS`` marker even if the cluster disables it."""
    return rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")


def write_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet to ``path``, which must not exist, and read the result back."""
    writer(rows).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def publish(rows: DataFrame, folder: str) -> DataFrame:
    """Write ``rows`` as the next Parquet version in ``folder`` and read the result back."""
    path = get_next_version_path(rows.sparkSession, folder)
    published_df = write_parquet(rows, path)
    logger.info("Wrote %s", path)
    return published_df
