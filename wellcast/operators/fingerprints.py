"""Compute content fingerprints for source files and stored filings."""

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellcast.functions.hashing import row_hash
from wellcast.operators.skew import lookup_join, salted_join
from wellcast.schema import SOURCE_COLUMNS
from wellcast.workspace import materialize

WHOLE_FILE_BYTES = 2 * 2**20
LINES_PER_BLOCK = 64


def compute_file_fingerprints(lines: DataFrame) -> DataFrame:
    """Compute each file's line count, byte count, SHA-256 and canonical name among duplicates.

    Small files are concatenated and hashed natively in Spark; larger files use a streaming hash.
    """
    file_sizes = materialize(
        lines.groupBy("file_name").agg(
            F.count("*").alias("line_count"),
            F.sum(F.octet_length("line_text") + 1).alias("byte_count"),
        )
    )
    is_small = F.col("byte_count") <= WHOLE_FILE_BYTES
    lines_with_size = lookup_join(lines, file_sizes, ["file_name"], spread_by="line_no")
    file_digest = F.sha2(_concat_lines(), 256).alias("sha256")
    digests = lines_with_size.filter(is_small).groupBy("file_name").agg(file_digest)
    if not file_sizes.filter(~is_small).isEmpty():
        digests = digests.unionByName(
            _compute_streaming_digests(lines_with_size.filter(~is_small))
        )
    return with_canonical_file_name(file_sizes.join(digests, "file_name"))


def with_canonical_file_name(files: DataFrame) -> DataFrame:
    """Add ``first_copy``, the lexicographically smallest file name with the same ``sha256``."""
    files = materialize(files)
    canonical_names = files.groupBy("sha256").agg(
        F.min("file_name").alias("first_copy")
    )
    joined = salted_join(files, canonical_names, ["sha256"], spread_by="file_name")
    return joined.select(
        "file_name", "line_count", "byte_count", "sha256", "first_copy"
    )


def compute_table_fingerprints(filings: DataFrame, keys: list[str]) -> DataFrame:
    """Compute ``registros`` and a ``fingerprint`` per group, or table-wide if ``keys`` is empty.

    The fingerprint is the SHA-256 of the group's key, row count and summed row hashes. Sums are
    independent of row order and partitioning, and allow partial aggregation before the shuffle.
    Unlike with XOR, duplicate rows do not cancel out.
    """
    hash_columns = [name for name in SOURCE_COLUMNS if name in filings.columns]
    hash_sums = [F.sum(word.cast("decimal(28, 0)")) for word in row_hash(hash_columns)]
    totals = filings.groupBy(keys).agg(
        F.count("*").alias("registros"), F.array(*hash_sums).alias("sums")
    )
    fingerprint = F.sha2(F.to_json(F.struct("*")), 256)
    return totals.select(*keys, "registros", fingerprint.alias("fingerprint"))


def _concat_lines() -> Column:
    """Concatenate a size-bounded group's lines in order as bytes, ending each with a newline."""
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line_text")))[
        "line_text"
    ]
    return F.concat(F.array_join(sorted_lines, "\n"), F.lit("\n")).cast("binary")


def _compute_streaming_digests(lines: DataFrame) -> DataFrame:
    """Compute the SHA-256 of arbitrarily large files incrementally.

    SHA-256 is sequential, so a single task must process each file. To avoid holding the whole file
    in memory, blocks of consecutive lines are built in parallel and streamed to that task in order.
    """

    def hash_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sorted_blocks = (block for batch in batches for block in batch.to_pylist())
        for name, file_blocks in groupby(sorted_blocks, itemgetter("file_name")):
            digest = hashlib.sha256()
            for block in file_blocks:
                digest.update(block["content"])
            yield pa.RecordBatch.from_pylist(
                [{"file_name": name, "sha256": digest.hexdigest()}]
            )

    return (
        lines.groupBy(
            "file_name", F.floor(F.col("line_no") / LINES_PER_BLOCK).alias("block")
        )
        .agg(_concat_lines().alias("content"))
        .repartition("file_name")
        .sortWithinPartitions("file_name", "block")
        .mapInArrow(hash_files, "file_name string, sha256 string")
    )
