"""Hadoop FileSystem helpers for small JSON records and versioned folders stored alongside the tables."""

import json
import posixpath
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

VERSIONS_DIR = "_versions"
CHUNK_BYTES = 4096


def join_path(folder: str, *parts: str) -> str:
    """Join ``parts`` onto the path or URI ``folder``."""
    return posixpath.join(str(folder), *parts)


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of ``location``, with its scheme and absolute path."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """List the names of the files and subfolders in a folder."""
    fs, path = _resolve_hadoop_path(spark, folder)
    return [status.getPath().getName() for status in fs.listStatus(path)]


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    fs, path = _resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(path).getLength()


def read_first_line(spark: SparkSession, location: str) -> str | None:
    """Return the text before a file's first line feed, decompressed with Spark's codecs, or None if it is empty."""
    _, path = _resolve_hadoop_path(spark, location)
    codec_streams = getattr(
        spark._jvm, "org.apache.spark.sql.execution.datasources.CodecStreams"
    )
    stream = codec_streams.createInputStream(
        spark._jsparkSession.sessionState().newHadoopConf(), path
    )
    try:
        chunks = [stream.readNBytes(CHUNK_BYTES)]
        while chunks[-1] and b"\n" not in chunks[-1]:
            chunks.append(stream.readNBytes(CHUNK_BYTES))
    finally:
        stream.close()
    text = b"".join(chunks).decode("utf-8-sig", "replace")
    return text.partition("\n")[0] if text else None


def write_record(spark: SparkSession, location: str, record: dict) -> None:
    """Write ``record`` as a single JSON file."""
    fs, path = _resolve_hadoop_path(spark, location)
    stream = fs.create(path, True)
    try:
        stream.write(json.dumps(record, indent=2, default=str).encode())
    finally:
        stream.close()


def read_json_record(spark: SparkSession, location: str) -> dict | None:
    """Read a JSON file, returning None if it is missing or partially written."""
    fs, path = _resolve_hadoop_path(spark, location)
    if not fs.exists(path):
        return None
    stream = fs.open(path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() == "ChecksumException":
            return None
        raise
    finally:
        stream.close()


def delete_folder(spark: SparkSession, own_folder: str) -> None:
    """Recursively delete a folder. Use only on folders that this run created under a generated name."""
    fs, path = _resolve_hadoop_path(spark, own_folder)
    fs.delete(path, True)


def delete_on_exit(spark: SparkSession, own_folder: str) -> None:
    """Mark a folder that this run just created for deletion when the application exits."""
    fs, path = _resolve_hadoop_path(spark, own_folder)
    fs.deleteOnExit(path)


@dataclass(frozen=True)
class RecordLog:
    """An append-only log of JSON files numbered from 0. Each append is one small write; partial writes are ignored."""

    spark: SparkSession
    folder: str

    def _location(self, number: int) -> str:
        return join_path(self.folder, f"{number:09d}.json")

    def get(self, number: int) -> dict | None:
        """Return the record with this sequence number, or None if there is none."""
        return read_json_record(self.spark, self._location(number))

    def __len__(self) -> int:
        upper_bound = 1
        while self.get(upper_bound - 1) is not None:
            upper_bound *= 2
        return bisect_left(
            range(upper_bound - 1),
            True,
            upper_bound // 2,
            key=lambda number: self.get(number) is None,
        )

    def __iter__(self) -> Iterator[dict]:
        return map(self.get, range(len(self)))

    def last(self) -> dict | None:
        """Return the latest record in O(log n) reads, or None if the log is empty."""
        return self.get(count - 1) if (count := len(self)) else None

    def append(self, record: dict) -> None:
        """Append a record. Concurrent writers are not supported."""
        write_record(self.spark, self._location(len(self)), record)


def current(spark: SparkSession, location: str) -> str:
    """Return the path of the latest published version of ``location``, or ``location`` itself if unversioned."""
    fs, path = _resolve_hadoop_path(spark, location)
    latest_version = (
        RecordLog(spark, join_path(location, VERSIONS_DIR)).last()
        if fs.isDirectory(path)
        else None
    )
    return join_path(location, latest_version["folder"]) if latest_version else location


@contextmanager
def replacing(spark: SparkSession, location: str) -> Iterator[str]:
    """Yield a new folder path under ``location`` and publish it as the ``current`` version if the block succeeds.

    The commit is atomic, even on object stores: it writes one small log record and moves no files, so readers
    see either the old or the new version wherever the job fails. Previous versions are never deleted; they are
    left to the site's retention policy.
    """
    version_log = RecordLog(spark, join_path(location, VERSIONS_DIR))
    folder = f"v{len(version_log)}-{uuid.uuid4().hex[:12]}"
    try:
        yield join_path(location, folder)
    except Exception:
        delete_folder(spark, join_path(location, folder))
        raise
    version_log.append({"folder": folder})
