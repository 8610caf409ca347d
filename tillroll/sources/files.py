"""Small-file I/O and folder listings on any file system accessible to the cluster.

Locations are Hadoop URIs (``hdfs://``, ``abfss://``, ``s3a://`` or plain paths), resolved with
the session's configuration. Only reports, models and metadata are read or written here, never
table data.
"""

import json
import logging
from collections.abc import Iterator, Mapping
from contextlib import closing
from typing import Any
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


def join_uri(uri: str, *names: str) -> str:
    """Append ``names`` to ``uri`` as path segments."""
    return "/".join([uri.rstrip("/"), *names])


def _resolve_hadoop_path(spark: SparkSession, uri: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def exists(spark: SparkSession, uri: str) -> bool:
    """Return whether a file or folder exists at ``uri``."""
    file_system, path = _resolve_hadoop_path(spark, uri)
    return file_system.exists(path)


def glob_uris(spark: SparkSession, pattern: str) -> list[str]:
    """Return the URIs that match a glob pattern, sorted by name."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or []
    ]


def iter_data_files(spark: SparkSession, uri: str) -> Iterator[str]:
    """Yield the entry names in a folder, if it exists, skipping marker and checksum files."""
    file_system, path = _resolve_hadoop_path(spark, uri)
    if file_system.exists(path):
        listing = file_system.listStatusIterator(path)
        while listing.hasNext():
            name = listing.next().getPath().getName()
            if not name.startswith(("_", ".")):
                yield name


def find_data_file(spark: SparkSession, uri: str) -> str | None:
    """Return the first name from ``iter_data_files``, or None if there are no data files."""
    return next(iter_data_files(spark, uri), None)


def rename(spark: SparkSession, uri: str, new_uri: str) -> None:
    """Move a file or folder to ``new_uri``, which must not already exist."""
    file_system, path = _resolve_hadoop_path(spark, uri)
    target = spark._jvm.org.apache.hadoop.fs.Path(new_uri)
    if file_system.exists(target) or not file_system.rename(path, target):
        raise OSError(f"Could not rename {uri} to {new_uri}")


def fingerprint(spark: SparkSession, uri: str) -> str | None:
    """Return a token that changes on rewrite or file deletion, or None if ``uri`` is missing."""
    file_system, path = _resolve_hadoop_path(spark, uri)
    if not file_system.exists(path):
        return None
    summary = file_system.getContentSummary(path)
    # Folder modification times are unreliable on object stores, so prefer the _SUCCESS marker's.
    success_marker = path.suffix("/_SUCCESS")
    mtime_path = success_marker if file_system.exists(success_marker) else path
    mtime = file_system.getFileStatus(mtime_path).getModificationTime()
    return f"{summary.getFileCount()} files, {summary.getLength()} bytes, changed at {mtime}"


def write_text(spark: SparkSession, uri: str, text: str) -> None:
    """Write ``text`` to a single UTF-8 file at ``uri``, overwriting any existing file."""
    file_system, path = _resolve_hadoop_path(spark, uri)
    with closing(file_system.create(path, True)) as stream:
        stream.write(text.encode("utf-8"))


def write_json(spark: SparkSession, uri: str, content: Mapping[str, Any]) -> None:
    """Write ``content`` as JSON to ``uri``, overwriting any existing file."""
    write_text(spark, uri, json.dumps(content, indent=2))


def read_json(spark: SparkSession, uri: str) -> dict[str, Any]:
    """Read and parse a small JSON file."""
    file_system, path = _resolve_hadoop_path(spark, uri)
    with closing(file_system.open(path)) as stream:
        return json.loads(bytes(stream.readAllBytes()))


def read_progress(spark: SparkSession, uri: str) -> dict[str, Any]:
    """Read a JSON progress file. Return ``{}`` if missing or unreadable, so the work is redone."""
    if not exists(spark, uri):
        return {}
    try:
        return read_json(spark, uri)
    except (Py4JJavaError, ValueError):
        log.warning("Ignoring the unreadable progress note %s", uri)
        return {}


def make_folder(spark: SparkSession, uri: str) -> str:
    """Create a folder if it doesn't exist, and return its fully qualified, escaped URI."""
    file_system, path = _resolve_hadoop_path(spark, uri)
    if not file_system.mkdirs(path):
        raise OSError(f"Could not create the folder {uri}")
    return file_system.makeQualified(path).toUri().toASCIIString()


class ManagedFolder:
    """A newly created, uniquely named folder. This library only ever deletes these folders."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.uri = join_uri(parent, f"{prefix}-{uuid4().hex}")
        self._file_system, self._path = _resolve_hadoop_path(spark, self.uri)
        if not self._file_system.mkdirs(self._path):
            raise OSError(f"Could not create the folder {self.uri}")

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._file_system.delete(self._path, True)
        self._file_system.cancelDeleteOnExit(self._path)

    def remove_at_exit(self) -> None:
        """Register the folder for deletion when Spark exits."""
        self._file_system.deleteOnExit(self._path)
