"""Pack tokenized documents into as few fixed-length training sequences as possible.

Token ids are stored in ``binary`` columns as little-endian unsigned 32-bit integers, the format
that a trainer memory-maps.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellcast.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    text_chunk_slices,
)
from wellcast.llm.corpus import text_bytes
from wellcast.llm.packing_plan import Run, plan_packing
from wellcast.llm.tokenizing import CHUNK_BYTES, Encoder
from wellcast.operators.ordering import with_row_number
from wellcast.workspace import materialize

SEQUENCE_LENGTH = 1024


def tokenize_and_split_documents(
    docs: DataFrame,
    encoder: Encoder,
    sequence_length: int = SEQUENCE_LENGTH,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize full texts, splitting only those longer than ``sequence_length``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids``. Every piece after a document's first has exactly ``sequence_length`` tokens. A null
    or empty text yields only the end token. Rows with null ids and duplicate rows are preserved,
    since a data mixture repeats documents intentionally.
    """

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunk_slices(batch["text"], CHUNK_BYTES):
                token_ids, offsets = encoder.encode(batch["text"][chunk])
                yield _split_into_pieces(
                    batch["doc_id"][chunk], token_ids, offsets, sequence_length
                )

    return docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        text_bytes(text_column).alias("text"),
    ).mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(pieces: DataFrame, sequence_length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, filling sequences contiguously from 0.

    Only the length histogram is collected to the driver. The resulting plan places the n-th piece
    of each length, with ties broken by ``doc_id``. Pieces are numbered by a range-partitioned sort,
    which spreads frequent lengths over many tasks. Full-length pieces get their own sequences
    without a shuffle; their ids are unique but not consecutive. Empty input gives empty output.
    """
    pieces = materialize(
        pieces.withColumns(
            {
                "sequence_id": F.monotonically_increasing_id(),
                "offset": F.lit(0).cast("long"),
            }
        )
    )
    short_pieces = pieces.filter(F.col("length") != sequence_length)
    histogram = np.zeros(sequence_length + 1, np.int64)
    for length, count in short_pieces.groupBy("length").count().take(sequence_length):
        if not 0 < length < sequence_length:
            raise ValueError(
                f"A piece of {length} ids does not fit a sequence of {sequence_length}."
            )
        histogram[length] = count
    runs, num_packed_sequences = plan_packing(histogram)
    full_pieces = pieces.filter(F.col("length") == sequence_length)
    full_pieces = full_pieces.withColumn(
        "sequence_id", F.col("sequence_id") + num_packed_sequences
    )
    return _apply_packing_plan(short_pieces, runs).unionByName(full_pieces)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
        )
    )


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray, sequence_length: int
) -> pa.RecordBatch:
    doc_lengths = np.diff(offsets)
    piece_counts = -(-doc_lengths // sequence_length)
    doc_index = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_index = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    end = (
        doc_lengths[doc_index]
        - (piece_counts[doc_index] - 1 - piece_index) * sequence_length
    )
    length = np.minimum(end, sequence_length)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": end - length,
            "length": length,
            "ids": to_binary_array(
                token_ids.astype("<i4", copy=False), 4 * lengths_to_offsets(length)
            ),
        }
    )


def _apply_packing_plan(short_pieces: DataFrame, runs: list[Run]) -> DataFrame:
    """Sort pieces and runs by length, then assign pieces to runs by a range join on row number."""
    plan = dict(
        zip(
            Run._fields,
            np.array(sorted(runs), np.int64).reshape(-1, len(Run._fields)).T,
        )
    )
    plan["first_number"] = lengths_to_offsets(plan["pieces"])[:-1] + 1
    plan = short_pieces.sparkSession.createDataFrame(pa.table(plan))
    numbered = with_row_number(
        short_pieces.select(F.struct("*").alias("row")),
        ["row.length", "row.doc_id"],
        "number",
    )
    rank = F.col("number") - F.col("first_number")
    in_run = (F.col("row.length") == F.col("length")) & rank.between(
        0, F.col("pieces") - 1
    )
    assigned_row = (
        F.col("row")
        .withField(
            "sequence_id",
            F.col("first_sequence") + F.floor(rank / F.col("per_sequence")),
        )
        .withField(
            "offset", F.col("offset") + rank % F.col("per_sequence") * F.col("length")
        )
    )
    return (
        numbered.join(F.broadcast(plan), in_run)
        .select(assigned_row.alias("row"))
        .select("row.*")
    )
