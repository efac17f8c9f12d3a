"""Exact nearest neighbour search over binary codes using incremental multi-index hashing.

Codes are split into m segments, each with its own hash table (Norouzi et al., "Fast exact search in
Hamming space with multi-index hashing", 2014). Step t probes segment ``t % m`` at radius
``t // m``. Any code not found by then differs in more than t bits, so a query terminates as soon as
its k-th verified distance is at most t.
"""

import math
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellcast.llm.arrays import (
    changes,
    flatten_to_bytes,
    lengths_to_offsets,
    chunk_slices,
    concat_ranges,
)
from wellcast.llm.corpus import deduplicate_by_id
from wellcast.llm.shipping import ship_library
from wellcast.workspace import materialize

CODES_PER_SHARD = 500_000
QUERIES_PER_BLOCK = 20_000
PROBES_PER_STEP = 2**18


def sign_code(vector: Column | str) -> Column:
    """Quantize a vector to a binary code with one bit per element, set if the element is positive.

    Null elements, NaN elements and padding in the last byte encode as 0. A null vector gives null.
    """
    vector = F.col(vector) if isinstance(vector, str) else vector

    def encode_hex_byte(offset: Column) -> Column:
        bits = [
            F.nanvl(F.get(vector, offset + bit), F.lit(0.0)) > 0 for bit in range(8)
        ]
        value = sum(
            F.when(is_set, 128 >> bit).otherwise(0) for bit, is_set in enumerate(bits)
        )
        return F.lpad(F.hex(value), 2, "0")

    offsets = F.sequence(F.lit(0), F.greatest(F.size(vector) - 1, F.lit(0)), F.lit(8))
    return F.when(
        vector.isNotNull(),
        F.unhex(F.array_join(F.transform(offsets, encode_hex_byte), "")),
    )


def find_nearest_codes(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 10,
    id_column: str = "vec_id",
    code_column: str = "code",
    codes_per_shard: int = CODES_PER_SHARD,
) -> DataFrame:
    """Find the ``k`` corpus rows nearest to each query by Hamming distance.

    Returns ``query_id``, ``rank``, ``neighbour_id`` and ``distance``. Ties go to the smaller id,
    and a query that is in the corpus can match itself. If the corpus has fewer than ``k`` rows, all
    are returned. Shorter codes are zero-padded. Both inputs are deduplicated by id, and rows with a
    null id or code are dropped. If either input is empty, so is the result.

    Among identical codes only the ``k`` smallest ids can be returned, so the rest are dropped
    before the shuffle. Each query block is then searched against each corpus shard, both of bounded
    size, and the per-shard results are merged.
    """
    if k < 1:
        raise ValueError("At least one neighbour must be asked for.")
    spark = corpus.sparkSession
    ship_library(spark)

    def prepare_codes(df: DataFrame) -> DataFrame:
        codes = df.select(F.col(id_column).cast("long"), code_column).toDF("id", "code")
        return deduplicate_by_id(codes, "id").filter(F.col("code").isNotNull())

    def get_count_and_width(df: DataFrame) -> tuple[int, int]:
        return df.agg(
            F.count("*"), F.coalesce(F.max(F.length("code")), F.lit(0))
        ).first()

    rank_in_code = F.row_number().over(Window.partitionBy("code").orderBy("id"))
    corpus = materialize(
        prepare_codes(corpus)
        .withColumn("place", rank_in_code)
        .filter(F.col("place") <= k)
    )
    queries = materialize(prepare_codes(queries))
    (corpus_count, corpus_width), (query_count, query_width) = get_count_and_width(
        corpus
    ), get_count_and_width(queries)
    width = max(corpus_width, query_width, 1)
    num_shards = corpus_count // codes_per_shard + 1
    parallelism = spark.sparkContext.defaultParallelism
    num_blocks = max(query_count // QUERIES_PER_BLOCK, parallelism // num_shards) + 1

    def assign_tiles(
        df: DataFrame,
        bucket_column: str,
        num_buckets: int,
        replica_column: str,
        num_replicas: int,
    ) -> DataFrame:
        replica_id = F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1))).alias(
            replica_column
        )
        return df.select(
            "id",
            "code",
            F.pmod(F.hash("id"), num_buckets).alias(bucket_column),
            replica_id,
        )

    candidates = (
        assign_tiles(queries, "block", num_blocks, "shard", num_shards)
        .groupBy("shard", "block")
        .cogroup(
            assign_tiles(corpus, "shard", num_shards, "block", num_blocks).groupBy(
                "shard", "block"
            )
        )
        .applyInArrow(
            lambda block, shard: _search_tile(block, shard, k, width),
            "query_id long, neighbour_id long, distance int",
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "neighbour_id")
    )
    ranked = candidates.select(
        "query_id", rank.alias("rank"), "neighbour_id", "distance"
    )
    return ranked.filter(F.col("rank") <= k)


class MultiIndex:
    """Per-segment hash tables for one shard of codes, built from a byte matrix.

    Each table has about as many buckets as there are codes, so a probe finds about one candidate.
    """

    def __init__(self, codes: np.ndarray):
        self.size = len(codes)
        self.bits = 8 * codes.shape[1]
        segment_bits = max(self.size.bit_length(), 4)
        self.segments = np.array_split(
            np.arange(self.bits), math.ceil(self.bits / segment_bits)
        )
        self.words = _to_uint64_words(codes)
        self.set_bits = np.bitwise_count(np.arange(1 << len(self.segments[0])))
        self.tables = []
        for bits, keys in zip(self.segments, self._values(codes)):
            bucket_sizes = np.bincount(keys, minlength=1 << len(bits))
            self.tables.append(
                (keys.argsort(), lengths_to_offsets(bucket_sizes), bucket_sizes)
            )

    def search(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return ``(distances, row_indices)`` for each query's ``k`` nearest codes."""
        query_words = _to_uint64_words(queries)
        query_keys = self._values(queries)
        sentinel = (self.bits + 1) * self.size
        top_k = np.tile(sentinel + np.arange(min(k, self.size)), (len(queries), 1))
        active_queries = np.arange(len(queries))
        for step in count():
            if not len(active_queries):
                return np.divmod(top_k, self.size)
            radius, segment = divmod(step, len(self.segments))
            row_indices, bucket_offsets, bucket_sizes = self.tables[segment]
            flip_masks = np.flatnonzero(self.set_bits[: len(bucket_sizes)] == radius)
            for query_slice in chunk_slices(
                np.arange(len(active_queries) + 1) * len(flip_masks), PROBES_PER_STEP
            ):
                probes = (
                    query_keys[segment][active_queries[query_slice], None] ^ flip_masks
                ).ravel()
                query_indices = np.repeat(active_queries[query_slice], len(flip_masks))
                hit_counts = bucket_sizes[probes]
                for probe_slice in chunk_slices(
                    lengths_to_offsets(hit_counts), PROBES_PER_STEP
                ):
                    candidates = row_indices[
                        concat_ranges(
                            bucket_offsets[probes[probe_slice]], hit_counts[probe_slice]
                        )
                    ]
                    self._verify(
                        top_k,
                        query_words,
                        np.repeat(query_indices[probe_slice], hit_counts[probe_slice]),
                        candidates,
                    )
            active_queries = active_queries[
                top_k[active_queries, -1] // self.size > step
            ]

    def _verify(
        self,
        top_k: np.ndarray,
        query_words: np.ndarray,
        query_indices: np.ndarray,
        candidates: np.ndarray,
    ) -> None:
        """Merge candidates into ``top_k`` in place, encoded as ``distance * size + row_index``."""
        distances = np.bitwise_count(
            query_words[query_indices] ^ self.words[candidates]
        ).sum(axis=1, dtype=np.int64)
        entries = distances * self.size + candidates
        is_better = entries < top_k[query_indices, -1]
        query_indices = query_indices[is_better]
        entries = entries[is_better]
        improved_queries = np.unique(query_indices)
        stride = (self.bits + 2) * self.size
        current_entries = top_k[improved_queries] + improved_queries[:, None] * stride
        merged = np.sort(np.append(current_entries, entries + query_indices * stride))
        merged = merged[changes(merged)]
        offsets = np.searchsorted(merged, improved_queries * stride)
        top_k[improved_queries] = (
            merged[offsets[:, None] + np.arange(top_k.shape[1])] % stride
        )

    def _values(self, codes: np.ndarray) -> list[np.ndarray]:
        """Convert each segment of the codes to an integer bucket key."""
        return [
            (codes[:, bits // 8] >> (bits % 8).astype(np.uint8) & 1)
            @ (1 << np.arange(len(bits)))
            for bits in self.segments
        ]


def _search_tile(block: pa.Table, shard: pa.Table, k: int, width: int) -> pa.Table:
    shard = shard.sort_by("id")
    distances = row_indices = np.zeros((len(block), 0), np.int64)
    if len(block) and len(shard):
        distances, row_indices = MultiIndex(_to_code_matrix(shard, width)).search(
            _to_code_matrix(block, width), k
        )
    return pa.table(
        {
            "query_id": np.repeat(block["id"].to_numpy(), row_indices.shape[1]),
            "neighbour_id": shard["id"].to_numpy()[row_indices.ravel()],
            "distance": distances.ravel().astype(np.int32),
        }
    )


def _to_code_matrix(table: pa.Table, width: int) -> np.ndarray:
    data, offsets = flatten_to_bytes(table["code"].combine_chunks())
    codes = np.zeros((len(table), width), np.uint8)
    codes[np.arange(width) < np.diff(offsets)[:, None]] = data
    return codes


def _to_uint64_words(codes: np.ndarray) -> np.ndarray:
    return np.pad(codes, [(0, 0), (0, -codes.shape[1] % 8)]).view(np.uint64)
