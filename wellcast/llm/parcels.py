"""Shuffle many small records by key in compressed blocks instead of one Spark row per record."""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from wellcast.llm.arrays import changes, mix64

SHUFFLE_BLOCK_SCHEMA = "address long, sender long, kind string, payload binary"

_ARROW_SCHEMA = pa.schema(
    {
        "address": pa.int64(),
        "sender": pa.int64(),
        "kind": pa.string(),
        "payload": pa.binary(),
    }
)
_IPC_WRITE_OPTIONS = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
_IPC_READ_OPTIONS = pa.ipc.IpcReadOptions(use_threads=False)


@dataclass(frozen=True)
class BucketShuffle:
    """Hash-partitions records by key into the given number of ``buckets``.

    A task writes at most ``fan_out`` blocks, keeping them large enough to compress well. With more
    buckets than that, blocks are first shuffled to a bucket range and then repartitioned. Routing
    depends only on a record's key and ``sender``, so task retries are deterministic.
    """

    buckets: int
    fan_out: int = 4096

    def pack(
        self, records: pa.Table, keys: np.ndarray, kind: str, sender: int
    ) -> pa.Table:
        """Partition a task's records by their 64-bit keys into shuffle blocks of one ``kind``."""
        bucket_ids = (mix64(keys) % self.buckets).astype(np.int32)
        return _partition_into_blocks(
            records.append_column("bucket", [bucket_ids]),
            self._spans()[0],
            kind,
            sender,
        )

    def deliver(self, blocks: DataFrame) -> GroupedData:
        """Shuffle the blocks emitted by tasks and group them by bucket."""
        for input_span, output_span in pairwise(self._spans()):
            blocks = _repartition_blocks(blocks, input_span, output_span)
        return blocks.groupBy("address")

    def _spans(self) -> list[int]:
        """Return the number of buckets per ``address`` at each shuffle stage."""
        spans = [1]
        while spans[0] * self.fan_out < self.buckets:
            spans.insert(0, spans[0] * self.fan_out)
        return spans


def get_bucket_id(blocks: pa.Table) -> int:
    """Return the bucket id of a group of shuffled blocks."""
    return blocks["address"][0].as_py()


def filter_by_kind(blocks: pa.Table, kind: str) -> pa.Table:
    """Return the blocks of the given ``kind`` without deserializing them."""
    return blocks.filter(pc.equal(blocks["kind"], kind)).cast(_ARROW_SCHEMA)


def unpack_records(blocks: pa.Table, kind: str) -> pa.Table | None:
    """Deserialize all records of the given ``kind``, or return ``None`` if there are none."""
    records = _deserialize_blocks(blocks, kind)
    return records and records.drop_columns("bucket")


def concat_blocks(tables: Iterable[pa.Table] = ()) -> pa.Table:
    """Concatenate zero or more tables of shuffle blocks."""
    return pa.concat_tables([_ARROW_SCHEMA.empty_table(), *tables])


def _repartition_blocks(
    blocks: DataFrame, input_span: int, output_span: int
) -> DataFrame:
    """Salt each bucket range into ``input_span`` groups and split into ``output_span`` ranges."""

    def repartition_group(group: pa.Table) -> pa.Table:
        kinds = group["kind"].unique().to_pylist()
        sender = group["sender"][0].as_py()
        return concat_blocks(
            _partition_into_blocks(
                _deserialize_blocks(group, kind), output_span, kind, sender
            )
            for kind in kinds
        )

    salted = blocks.withColumn("sender", F.col("sender") % input_span)
    return salted.groupBy("address", "sender").applyInArrow(
        repartition_group, SHUFFLE_BLOCK_SCHEMA
    )


def _deserialize_blocks(blocks: pa.Table, kind: str) -> pa.Table | None:
    payloads = filter_by_kind(blocks, kind)["payload"]
    tables = [
        pa.ipc.open_stream(payload.as_buffer(), options=_IPC_READ_OPTIONS).read_all()
        for payload in payloads
    ]
    return pa.concat_tables(tables).combine_chunks() if tables else None


def _partition_into_blocks(
    records: pa.Table, span: int, kind: str, sender: int
) -> pa.Table:
    addresses = records["bucket"].to_numpy() // span
    order = pc.array_sort_indices(pa.array(addresses)).to_numpy()
    starts = np.flatnonzero(changes(addresses[order]))
    payloads = []
    for start, end in pairwise([*starts, len(order)]):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(
            sink, records.schema, options=_IPC_WRITE_OPTIONS
        ) as stream:
            stream.write_table(records.take(order[start:end]))
        payloads.append(sink.getvalue().to_pybytes())
    columns = [
        addresses[order[starts]],
        [sender] * len(starts),
        [kind] * len(starts),
        payloads,
    ]
    return pa.table(columns, schema=_ARROW_SCHEMA)
