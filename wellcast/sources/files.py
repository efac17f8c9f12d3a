"""Recursive file listings with names, sizes and digests.

As usual in Spark, files whose names start with ``_`` or ``.`` are treated as in progress and
skipped, and empty files are ignored.
"""

import hashlib
import re

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellcast.sources.documents import absolute_path

# Spark hashes files up to this size in memory. Larger files are streamed in chunks.
WHOLE_FILE_BYTES = 64 * 2**20
CHUNK_BYTES = 2**20

_URI_PREFIX_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def relative_file_path(spark: SparkSession, base_path: str) -> Column:
    """Return a scanned file's decoded path relative to ``base_path``, or its name if they match."""
    prefix = (
        re.sub(_URI_PREFIX_PATTERN, "", absolute_path(spark, base_path)).rstrip("/")
        + "/"
    )
    encoded_path = F.regexp_replace("_metadata.file_path", _URI_PREFIX_PATTERN, "")
    path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    relative_path = F.substr(path, F.lit(len(prefix) + 1))
    return F.when(path.startswith(prefix), relative_path).otherwise(
        F.substring_index(path, "/", -1)
    )


def scan_files(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """Return ``file_name``, ``byte_count``, ``address`` and ``content`` (read only if used)."""
    reader = spark.read.options(pathGlobFilter=pattern, recursiveFileLookup=True)
    files_df = reader.load(path, "binaryFile")
    return files_df.select(
        relative_file_path(spark, path).alias("file_name"),
        F.col("length").alias("byte_count"),
        F.col("_metadata.file_path").alias("address"),
        "content",
    )


def compute_file_digests(
    spark: SparkSession, path: str, pattern: str = "*"
) -> DataFrame:
    """Compute each file's ``byte_count`` and the ``sha256`` of its raw bytes on the executors."""

    @F.arrow_udf("string")
    def hash_in_chunks(uris: pa.Array) -> pa.Array:
        digests = []
        for uri in uris.to_pylist():
            fs, file_path = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
            digests.append(hashlib.sha256())
            with fs.open_input_stream(file_path, compression=None) as stream:
                while chunk := stream.read(CHUNK_BYTES):
                    digests[-1].update(chunk)
        return pa.array([digest.hexdigest() for digest in digests], pa.string())

    files_df = scan_files(spark, path, pattern)
    size = F.col("byte_count")
    small_df = files_df.filter(size <= WHOLE_FILE_BYTES).withColumn(
        "sha256", F.sha2("content", 256)
    )
    large_df = files_df.filter(size > WHOLE_FILE_BYTES).withColumn(
        "sha256", hash_in_chunks("address")
    )
    return small_df.union(large_df).select("file_name", "byte_count", "sha256")
