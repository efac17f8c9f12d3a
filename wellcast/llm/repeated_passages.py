"""Exact substring deduplication across documents, using longest-previous-factor (LPF) arrays.

A byte is removed if it is covered by a window of ``min_length`` bytes whose longest previous
factor, among documents with a smaller id, is the whole window. A suffix array over the full corpus
would not fit on one machine, so suffixes are partitioned by their window's *anchor* (see
:func:`windows.segments`). Matching suffixes share an anchor, so each partition can build its own
suffix array:

1. Shuffle only the anchors and prune the suffixes whose anchor occurs in a single document. This
   avoids sorting most of the corpus.
2. Shuffle the remaining suffixes by anchor, sort them, and compare each with its previous and next
   neighbours from smaller ids. Matching is byte-exact; hashes are only used for partitioning.
3. Shuffle the repeated windows by document id and remove them from the texts.

Boilerplate and heavily duplicated text produce hot anchors that would overload a task. These are
detected by sampling, and their suffixes are matched in three rounds that each forward only first
occurrences: within a shard, within a salted group of shards, and across groups. Sampling never
affects the result.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellcast.functions.numbers import SEED
from wellcast.llm.arrays import (
    changes,
    to_binary_array,
    flatten_to_bytes,
    lengths_to_offsets,
    chunk_slices,
    concat_ranges,
)
from wellcast.llm.corpus import select_document_texts
from wellcast.llm.parcels import (
    SHUFFLE_BLOCK_SCHEMA,
    BucketShuffle,
    get_bucket_id,
    filter_by_kind,
    concat_blocks,
    unpack_records,
)
from wellcast.llm.shipping import ship_library
from wellcast.llm.suffix_arrays import longest_previous_factors
from wellcast.llm.windows import (
    select_runs,
    select_windows,
    merge_runs,
    get_run_columns,
    segments,
)

MIN_LENGTH = 50
SUFFIXES_PER_ARRAY = 2**13
BATCHES_PER_SHUFFLE_WRITE = 6

RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, length: long>>, kept binary"


@dataclass(frozen=True)
class PartitioningConfig:
    """Partitioning and skew-handling settings. None of them affects the result.

    An anchor is hot if its window count, estimated from a sample, exceeds ``hot_windows``. Only the
    top ``max_hot_anchors`` are used; any other has under ``1 / max_hot_anchors`` of all windows.
    """

    shard_bytes: int = 12 * 2**20
    fan_out: int = BucketShuffle.fan_out
    probe_fraction: float = 0.005
    hot_windows: int = 200_000
    max_hot_anchors: int = 500_000


def remove_repeated_passages(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    id_column: str = "doc_id",
    text_column: str = "text",
    sizing: PartitioningConfig = PartitioningConfig(),
) -> DataFrame:
    """Remove passages that already occur in a document with a smaller id.

    Returns one row per document: ``doc_id``, ``n_bytes``, the ``removed`` spans and ``kept`` bytes.

    Texts are processed as UTF-8 bytes, so a span boundary may split a character. Matches never
    cross document boundaries and are computed on the original input, so the first occurrence of a
    passage is retained, as are repeats within a document. Null texts are treated as empty, and
    texts under ``min_length`` bytes are unchanged. Rows with a null id are dropped, rows sharing an
    id count as one document, and empty input gives empty output.
    """
    if min_length < 8:
        raise ValueError("Passages must be at least 8 bytes long.")
    spark = docs.sparkSession
    ship_library(spark)
    texts = select_document_texts(docs, id_column, text_column).select(
        "doc_id", F.lit(0).alias("start"), F.col("text").alias("content")
    )
    total_bytes = texts.agg(F.sum(F.octet_length("content"))).first()[0] or 0
    shard_count = max(
        total_bytes // sizing.shard_bytes, spark.sparkContext.defaultParallelism
    )
    shuffle = BucketShuffle(shard_count, sizing.fan_out)
    stages = _DedupStages(
        shuffle, min_length, _find_hot_anchors(texts, min_length, sizing)
    )

    shards = shuffle.deliver(
        texts.mapInArrow(lambda batches: stages.shard(batches), SHUFFLE_BLOCK_SCHEMA)
    )
    anchors = shards.applyInArrow(
        lambda shard: stages.announce(shard), SHUFFLE_BLOCK_SCHEMA
    )
    shared_runs = shuffle.deliver(anchors).applyInArrow(
        lambda blocks: stages.find_shared(blocks), SHUFFLE_BLOCK_SCHEMA
    )
    match_blocks = shards.cogroup(shuffle.deliver(shared_runs)).applyInArrow(
        lambda shard, runs: stages.send_suffixes(shard, runs), SHUFFLE_BLOCK_SCHEMA
    )
    for _ in range(2 if len(stages.hot_anchors) else 1):
        match_blocks = shuffle.deliver(match_blocks).applyInArrow(
            lambda blocks: stages.match(blocks), SHUFFLE_BLOCK_SCHEMA
        )
    return shards.cogroup(shuffle.deliver(match_blocks)).applyInArrow(
        lambda shard, repeats: stages.cut(shard, repeats), RESULT_SCHEMA
    )


def _find_hot_anchors(
    texts: DataFrame, window_length: int, sizing: PartitioningConfig
) -> pa.Array:
    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            runs = segments(pa.table(batch), window_length)
            signed_anchors = runs["anchor"].to_numpy().view(np.int64)
            yield pa.record_batch(
                {"anchor": signed_anchors, "count": runs["count"].to_numpy()}
            )

    top_anchors = (
        texts.sample(sizing.probe_fraction, seed=SEED)
        .mapInArrow(extract_anchors, "anchor long, count int")
        .groupBy("anchor")
        .agg(F.sum("count").alias("windows"))
        .filter(F.col("windows") > sizing.hot_windows * sizing.probe_fraction)
        .orderBy(F.desc("windows"))
        .take(sizing.max_hot_anchors)
    )
    return pa.array([row.anchor for row in top_anchors], pa.int64()).view(pa.uint64())


@dataclass(frozen=True)
class _DedupStages:
    """Deduplication stages in execution order. Each transforms one bucket's shuffle blocks."""

    post: BucketShuffle
    length: int
    hot_anchors: pa.Array

    def shard(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Partition texts by document id so that matches can be routed back to them."""
        source_id = TaskContext.get().partitionId()
        for batch_group in batched(batches, BATCHES_PER_SHUFFLE_WRITE):
            texts = pa.Table.from_batches(batch_group).combine_chunks()
            yield from self._by_document(texts, "texts", source_id).to_batches()

    def announce(self, shard: pa.Table) -> pa.Table:
        """Emit each anchor's occurrences to its bucket. The low 32 bits suffice as a fingerprint."""
        runs = segments(unpack_records(shard, "texts"), self.length)
        anchors = runs["anchor"].to_numpy()
        is_hot = self._is_hot(runs)
        occurrences = runs.drop_columns("anchor").append_column(
            "mark", [anchors.astype(np.uint32)]
        )
        partition_keys = np.where(
            is_hot, runs["doc_id"].to_numpy().view(np.uint64), anchors
        )
        occurrences = occurrences.append_column("is_hot", [is_hot])
        return self.post.pack(
            occurrences, partition_keys, "anchors", get_bucket_id(shard)
        )

    def find_shared(self, blocks: pa.Table) -> pa.Table:
        """Emit the runs whose anchor is hot or occurs in multiple documents, keyed by document."""
        occurrences = unpack_records(blocks, "anchors")
        sort_keys = occurrences["mark"].to_numpy().astype(np.int64) << 32 | np.arange(
            len(occurrences)
        )
        sort_keys.sort()
        order = sort_keys & 0xFFFFFFFF
        is_group_start = changes(sort_keys >> 32)
        group_ids = np.cumsum(is_group_start)
        is_multi_doc = np.zeros(group_ids[-1] + 1, bool)
        is_multi_doc[
            group_ids[
                changes(occurrences["doc_id"].to_numpy()[order]) & ~is_group_start
            ]
        ] = True
        is_shared = np.array(occurrences["is_hot"])
        is_shared[order[is_multi_doc[group_ids]]] = True
        runs = occurrences.select(["doc_id", "start", "count"]).filter(is_shared)
        return self._by_document(runs, "shared", get_bucket_id(blocks))

    def send_suffixes(self, shard: pa.Table, blocks: pa.Table) -> pa.Table:
        """Emit the bytes of shared runs keyed by anchor, deduplicating hot runs locally first."""
        if not (shared_runs := unpack_records(blocks, "shared")):
            return concat_blocks()
        source_id = get_bucket_id(shard)
        spans = merge_runs(shared_runs, self.length - 1)
        data, is_covered = _compute_span_mask(
            unpack_records(shard, "texts").sort_by("doc_id"), spans
        )
        content = to_binary_array(
            data[is_covered], lengths_to_offsets(spans["count"].to_numpy())
        )
        runs = segments(spans.append_column("content", content), self.length, True)
        is_hot = self._is_hot(runs)
        hot_runs = runs.filter(is_hot)
        runs = runs.filter(~is_hot)
        output_blocks = [
            self.post.pack(runs, runs["anchor"].to_numpy(), "suffixes", source_id)
        ]
        if hot_runs:
            output_blocks += self._match(
                hot_runs, source_id, "hot", source_id % math.isqrt(self.post.buckets)
            )
        return concat_blocks(output_blocks)

    def match(self, blocks: pa.Table) -> pa.Table:
        """Find repeats among a bucket's suffixes and forward those from earlier rounds."""
        output_blocks = [filter_by_kind(blocks, "repeats")]
        if suffixes := unpack_records(blocks, "suffixes"):
            output_blocks += self._match(suffixes, get_bucket_id(blocks))
        if hot_runs := unpack_records(blocks, "hot"):
            output_blocks += self._match(hot_runs, get_bucket_id(blocks), "suffixes")
        return concat_blocks(output_blocks)

    def cut(self, shard: pa.Table, blocks: pa.Table) -> pa.Table:
        """Remove every byte covered by a repeated window."""
        texts = unpack_records(shard, "texts").sort_by("doc_id")
        empty_runs = texts[:0].append_column("count", pa.array([], pa.int32()))
        spans = merge_runs(
            unpack_records(blocks, "repeats") or empty_runs, self.length - 1
        )
        doc_ids, starts, lengths = (
            column.astype(np.int64) for column in get_run_columns(spans)
        )
        data, is_removed = _compute_span_mask(texts, spans)
        doc_sizes = pc.binary_length(texts["content"]).to_numpy().astype(np.int64)
        span_offsets = np.append(
            np.searchsorted(doc_ids, texts["doc_id"].to_numpy()), len(doc_ids)
        )
        kept_offsets = (
            lengths_to_offsets(doc_sizes) - lengths_to_offsets(lengths)[span_offsets]
        )
        removed_spans = pa.StructArray.from_arrays(
            [starts, lengths], ["start", "length"]
        )
        return pa.table(
            {
                "doc_id": texts["doc_id"],
                "n_bytes": doc_sizes,
                "removed": pa.ListArray.from_arrays(
                    span_offsets.astype(np.int32), removed_spans
                ),
                "kept": to_binary_array(data[~is_removed], kept_offsets),
            }
        )

    def _match(
        self,
        runs: pa.Table,
        source_id: int,
        forward_kind: str | None = None,
        salt: int = 0,
    ) -> list[pa.Table]:
        """Return shuffle blocks of the repeated windows.

        If ``forward_kind`` is set, also emit the remaining windows as that kind for the next round.
        """
        order = runs["anchor"].to_numpy().argsort()
        anchor_offsets = np.append(
            np.flatnonzero(changes(runs["anchor"].to_numpy()[order])), len(runs)
        )
        window_offsets = lengths_to_offsets(runs["count"].to_numpy()[order])[
            anchor_offsets
        ]
        repeats, unmatched = [], []
        for anchor_slice in chunk_slices(window_offsets, SUFFIXES_PER_ARRAY):
            chunk = runs.take(
                order[
                    anchor_offsets[anchor_slice.start] : anchor_offsets[
                        anchor_slice.stop
                    ]
                ]
            )
            is_repeat = _flag_repeated_windows(chunk, self.length)
            repeats.append(select_runs(chunk, is_repeat))
            if forward_kind:
                unmatched.append(select_windows(chunk, ~is_repeat, self.length))
        output_blocks = [
            self._by_document(
                pa.concat_tables(repeats).combine_chunks(), "repeats", source_id
            )
        ]
        if forward_kind:
            windows = pa.concat_tables(unmatched).combine_chunks()
            salted_keys = windows["anchor"].to_numpy() + salt
            output_blocks.append(
                self.post.pack(windows, salted_keys, forward_kind, source_id)
            )
        return output_blocks

    def _is_hot(self, runs: pa.Table) -> np.ndarray:
        return pc.is_in(runs["anchor"], self.hot_anchors).to_numpy().astype(bool)

    def _by_document(self, records: pa.Table, kind: str, source_id: int) -> pa.Table:
        return self.post.pack(records, records["doc_id"].to_numpy(), kind, source_id)


def _flag_repeated_windows(runs: pa.Table, window_length: int) -> np.ndarray:
    """Return a mask, in run order, of windows that also occur in a run with a smaller document id.

    Identical runs within a document are added to the suffix array only once.
    """
    doc_ids, _, counts = get_run_columns(runs)
    contents = runs["content"].combine_chunks()
    data, offsets = flatten_to_bytes(contents)
    dedup_keys = np.unique(doc_ids, return_inverse=True)[1] << 32
    dedup_keys |= contents.dictionary_encode().indices.to_numpy()
    _, unique_idx, inverse_idx = np.unique(
        dedup_keys, return_index=True, return_inverse=True
    )
    starts = concat_ranges(offsets[unique_idx], counts[unique_idx])
    suffix_doc_ids = np.repeat(doc_ids[unique_idx], counts[unique_idx])
    lpf = longest_previous_factors(
        data, starts, suffix_doc_ids, depth=window_length, shortest=window_length
    )
    return (lpf >= window_length)[
        concat_ranges(lengths_to_offsets(counts[unique_idx])[inverse_idx], counts)
    ]


def _compute_span_mask(
    texts: pa.Table, spans: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated text bytes and a mask of the bytes covered by a span.

    ``texts`` must be sorted by id and ``spans`` must already be merged.
    """
    data, offsets = flatten_to_bytes(texts["content"].combine_chunks())
    doc_ids, starts, lengths = get_run_columns(spans)
    abs_starts = offsets[np.searchsorted(texts["doc_id"].to_numpy(), doc_ids)] + starts
    boundaries = np.concatenate(
        [[0], np.column_stack([abs_starts, abs_starts + lengths]).ravel(), [len(data)]]
    )
    return data, np.repeat(np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries))
