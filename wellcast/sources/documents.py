"""Small JSON documents (reports, manifests) on any file system that Spark can write to."""

import json
import re
import uuid
from datetime import date
from typing import Any

from pyspark.sql import SparkSession

from wellcast.errors import ConcurrentWriteError


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so any process can resolve it."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_directory(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_directory_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def write_new_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


class PublishedDocument:
    """A versioned JSON document, stored in one directory as ``0000000001.json`` and so on.

    Each version is written to a hidden temporary file and then renamed, so it appears atomically.
    The highest version is current. Earlier versions are retained as history.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def version(self) -> int:
        """Return the current version number, or 0 if nothing has been published."""
        names = list_directory(self.spark, self.folder)
        matches = (re.fullmatch(r"([0-9]{10})\.json", name) for name in names)
        return max((int(match[1]) for match in matches if match), default=0)

    def read(self, version: int | None = None) -> dict[str, Any] | None:
        """Read a version (default: current). Return ``None`` if nothing has been published."""
        version = self.version() if version is None else version
        if version == 0:
            return None
        fs, hadoop_path = _resolve_hadoop_path(self.spark, self._location(version))
        stream = fs.open(hadoop_path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def publish(self, content: dict[str, Any], replacing: int | None = None) -> None:
        """Publish ``content`` as a new version. Fail if ``replacing`` is set and is out of date."""
        version = (self.version() if replacing is None else replacing) + 1
        text = json.dumps(content, default=date.isoformat, ensure_ascii=False, indent=2)
        temp_file = f"{self.folder}/_{uuid.uuid4().hex}.draft"
        write_new_file(self.spark, temp_file, f"{text}\n".encode())
        fs, temp_path = _resolve_hadoop_path(self.spark, temp_file)
        _, target_path = _resolve_hadoop_path(self.spark, self._location(version))
        if fs.exists(target_path) or not fs.rename(temp_path, target_path):
            raise ConcurrentWriteError(
                f"{self.folder} was changed by another run; run again."
            )

    def _location(self, version: int) -> str:
        return f"{self.folder}/{version:010d}.json"


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path``. PySpark has no public API for them."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
