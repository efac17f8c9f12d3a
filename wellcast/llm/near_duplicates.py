"""Near-duplicate detection using min-max hash LSH, verified against full shingle sets.

1. Deduplicate documents with identical word sequences and split each signature into LSH bands.
2. Use the minimum id in each bucket as its leader. Buckets with the same leader form a *candidate
   group*, so a document is shuffled a few times instead of once per band.
3. Partition each candidate group into *tiles* of bounded size. A task compares the members of a
   tile and emits only the edges that merge components, never all pairs.
4. If a multi-tile group still has several components, compare every member outside the largest
   component with every other member in additional tiles. No candidate pair is missed, and the cost
   of a large duplicate group is proportional to its size times the number of unmerged members.
5. Boilerplate puts many unrelated documents in one group, where they all remain unmerged. Such
   groups are *pruned* first: a document cannot gain an edge if too many of its shingles occur in
   no other component, which a single shingle count detects without pairwise comparisons.
"""

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from wellcast.llm.components import EDGE_SCHEMA, connected_components
from wellcast.llm.corpus import (
    select_document_texts,
    semi_join_on_doc_id,
    select_documents_by_id,
)
from wellcast.llm.minmax_hash import MinMaxHash, split_words
from wellcast.llm.shipping import ship_library
from wellcast.operators.skew import salted_join
from wellcast.workspace import materialize

# Document weight is 1 + n_shingles // SHINGLES_PER_WEIGHT_UNIT. A block holds `block_weight` units.
SHINGLES_PER_WEIGHT_UNIT = 1_000
BLOCK_WEIGHT = 1_000

# Replicate one in N members to a second block to connect the blocks of a large group.
CROSS_BLOCK_SAMPLE_ONE_IN = 8

# Up to this many blocks of unmerged members, pairing shuffles fewer bytes than counting shingles.
MAX_UNPRUNED_BLOCKS = 3

BITS_PER_SHINGLE = 8
EDGES_PER_BATCH = 10_000
MEMBER_COLUMNS = ["leader", "doc_id", "weight", "root"]


def find_near_duplicate_groups(
    docs: DataFrame,
    hasher: MinMaxHash = MinMaxHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the minimum id in the connected component; only that document is ``kept``.
    Null or wordless texts have no shingles and match nothing. Texts are never truncated.
    Rows with a null id are dropped, rows sharing an id count as one document, and empty input
    gives empty output. ``block_weight`` bounds task memory and does not affect the result.
    """
    ship_library(docs.sparkSession)
    texts = select_document_texts(docs, id_column, text_column)
    sketches = materialize(_compute_sketches(texts, hasher))
    unique_docs = materialize(
        sketches.filter(F.col("n_shingles") > 0)
        .groupBy("digest", "n_shingles", "buckets")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    )
    members = materialize(_build_candidate_groups(unique_docs, block_weight))
    candidates = materialize(semi_join_on_doc_id(texts, members))

    roots = connected_components(
        _verify_candidates(_build_initial_tiles(members), candidates, hasher)
    )
    large_groups = members.filter(F.col("blocks") > 1)
    if large_groups.count():
        large_groups = materialize(
            _with_roots(large_groups, roots).select(*MEMBER_COLUMNS)
        )
        large_groups = _prune_members(
            large_groups, unique_docs, candidates, hasher, block_weight
        )
        extra_edges = _verify_candidates(
            _build_remaining_tiles(large_groups, block_weight), candidates, hasher
        )
        roots = connected_components(roots.unionByName(extra_edges))

    digest_roots = (
        unique_docs.join(roots, F.col("doc_id") == F.col("node"), "left")
        .filter((F.col("copies") > 1) | F.col("root").isNotNull())
        .select("digest", F.coalesce("root", "doc_id").alias("root"))
    )
    component_id = F.coalesce("root", "doc_id")
    return salted_join(
        sketches, materialize(digest_roots), ["digest"], "doc_id", "left"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, hasher: MinMaxHash = MinMaxHash()
) -> DataFrame:
    """Keep the document with the minimum ``doc_id`` in each group, preserving all columns."""
    return select_documents_by_id(
        docs, find_near_duplicate_groups(docs, hasher).filter("kept")
    )


def _compute_sketches(texts: DataFrame, hasher: MinMaxHash) -> DataFrame:
    """Compute each document's shingle count, 128-bit word digest and LSH bucket per band."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, signatures = [], [], []
            for text in batch["text"]:
                words = split_words(text.as_py())
                hashes = hasher.shingle_hashes(words)
                sizes.append(len(hashes))
                digests.append(xxh3_128_digest(b" ".join(words)))
                signatures.append(hasher.signature(hashes))
            keys = hasher.band_keys(np.array(signatures, np.uint32)).ravel()
            offsets = np.arange(0, len(keys) + 1, hasher.bands, dtype=np.int32)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": pa.array(sizes, pa.int64()),
                    "digest": pa.array(digests, pa.binary()),
                    "buckets": pa.ListArray.from_arrays(offsets, keys),
                }
            )

    return texts.mapInArrow(
        sketch_batches,
        "doc_id long, n_shingles long, digest binary, buckets array<long>",
    )


def _build_candidate_groups(unique_docs: DataFrame, block_weight: int) -> DataFrame:
    """Return each member's ``leader``, ``doc_id``, ``weight`` and its group's ``blocks`` count."""
    weight = (1 + F.floor(F.col("n_shingles") / SHINGLES_PER_WEIGHT_UNIT)).alias(
        "weight"
    )
    doc_buckets = unique_docs.select(
        "doc_id", weight, F.explode("buckets").alias("bucket")
    )
    leaders = materialize(
        doc_buckets.groupBy("bucket")
        .agg(F.min("doc_id").alias("leader"), F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    members = materialize(
        salted_join(doc_buckets, leaders, ["bucket"], "doc_id")
        .select("leader", "doc_id", "weight")
        .distinct()
    )
    block_counts = members.groupBy("leader").agg(
        F.ceil(F.sum("weight") / block_weight).alias("blocks")
    )
    return salted_join(members, materialize(block_counts), ["leader"], "doc_id")


def _hash_bucket(num_buckets: Column | int, seed: int = 0) -> Column:
    """Hash a member into one of ``num_buckets``; each ``seed`` gives an independent assignment."""
    return F.pmod(F.xxhash64("leader", "doc_id", F.lit(seed)), num_buckets)


def _build_initial_tiles(members: DataFrame) -> DataFrame:
    num_blocks = F.col("blocks")
    replica_block = F.when(
        _hash_bucket(CROSS_BLOCK_SAMPLE_ONE_IN, 1) == 0, _hash_bucket(num_blocks, 2)
    ).otherwise(_hash_bucket(num_blocks))
    return members.withColumn(
        "block",
        F.explode(F.array_distinct(F.array(_hash_bucket(num_blocks), replica_block))),
    ).select(
        "doc_id",
        F.col("doc_id").alias("root"),
        F.xxhash64("leader", "block").alias("tile"),
    )


def _with_roots(members: DataFrame, roots: DataFrame) -> DataFrame:
    joined = members.join(roots, F.col("doc_id") == F.col("node"), "left")
    return joined.withColumn("root", F.coalesce("root", "doc_id"))


def _summarize_unmerged_groups(members: DataFrame, block_weight: int) -> DataFrame:
    """Find each unmerged group's ``largest`` component and count blocks inside and outside it."""
    return materialize(
        members.groupBy("leader", "root")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("leader")
        .agg(
            F.max(F.struct("weight", "root"))["root"].alias("largest"),
            F.ceil((F.sum("weight") - F.max("weight")) / block_weight).alias(
                "outer_blocks"
            ),
            F.ceil(F.max("weight") / block_weight).alias("inner_blocks"),
        )
        .filter(F.col("outer_blocks") > 0)
    )


def _prune_members(
    members: DataFrame,
    unique_docs: DataFrame,
    candidates: DataFrame,
    hasher: MinMaxHash,
    block_weight: int,
) -> DataFrame:
    """In highly fragmented groups, drop members that cannot match any other component.

    Shingles exclusive to a component cannot be shared outside it, which bounds the similarity.
    """
    fragmented_groups = _summarize_unmerged_groups(members, block_weight).filter(
        F.col("outer_blocks") > MAX_UNPRUNED_BLOCKS
    )
    if fragmented_groups.isEmpty():
        return members
    members = materialize(
        salted_join(members, fragmented_groups, ["leader"], "doc_id", "left")
    )
    is_fragmented = F.col("outer_blocks").isNotNull()
    docs = members.filter(is_fragmented).select("doc_id", "root").distinct()
    docs = materialize(
        docs.join(unique_docs.select("doc_id", "n_shingles").hint("merge"), "doc_id")
    )
    exclusive_counts = materialize(_count_exclusive_shingles(docs, candidates, hasher))
    size = F.col("n_shingles")
    matchable_docs = salted_join(
        docs, exclusive_counts, ["root"], "doc_id", "left"
    ).filter(hasher.is_similar(size - F.coalesce("n_own", F.lit(0)), size))
    retained_members = semi_join_on_doc_id(
        members.filter(is_fragmented), matchable_docs
    )
    return materialize(
        members.filter(~is_fragmented).union(retained_members).select(*MEMBER_COLUMNS)
    )


def _count_exclusive_shingles(
    docs: DataFrame, candidates: DataFrame, hasher: MinMaxHash
) -> DataFrame:
    """Count the shingles found in all documents of a ``root`` and no others, as ``n_own``."""

    @F.arrow_udf("array<long>")
    def hash_shingles(texts: pa.Array) -> pa.Array:
        hash_sets = (hasher.shingle_hashes(split_words(text.as_py())) for text in texts)
        return pa.array(
            [hashes.view(np.int64) for hashes in hash_sets], pa.list_(pa.int64())
        )

    component_sizes = docs.groupBy("root").agg(F.count("*").alias("holders"))
    return (
        docs.join(candidates.hint("merge"), "doc_id")
        .select("root", F.explode_outer(hash_shingles("text")).alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("root"), F.max("root"), F.count("*"))
        .toDF("shingle", "root", "last_root", "holders")
        .filter(F.col("root") == F.col("last_root"))
        .groupBy("root", "holders")
        .agg(F.count("*").alias("n_own"))
        .join(component_sizes.hint("merge"), ["root", "holders"])
        .drop("holders")
    )


def _build_remaining_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Pair each block outside the largest component with every block, including itself."""
    outer_blocks = F.col("outer_blocks")
    inner_blocks = F.col("inner_blocks")
    in_largest = F.col("root") == F.col("largest")
    block = F.when(in_largest, outer_blocks + _hash_bucket(inner_blocks)).otherwise(
        _hash_bucket(outer_blocks)
    )
    partner_blocks = F.sequence(
        F.lit(0),
        F.when(in_largest, outer_blocks).otherwise(outer_blocks + inner_blocks) - 1,
    )
    tile = F.xxhash64("leader", F.least(block, "partner"), F.greatest(block, "partner"))
    return (
        salted_join(
            members,
            _summarize_unmerged_groups(members, block_weight),
            ["leader"],
            "doc_id",
        )
        .withColumn("partner", F.explode(partner_blocks))
        .select("doc_id", "root", tile.alias("tile"))
    )


def _verify_candidates(
    tiles: DataFrame, candidates: DataFrame, hasher: MinMaxHash
) -> DataFrame:
    """Return edges between the ``root``s of similar documents in the same ``tile``."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        by_tile = groupby(rows, itemgetter(0))
        edges = (
            edge
            for _, members in by_tile
            for edge in _merge_tile_components(members, hasher)
        )
        for edge_batch in batched(edges, EDGES_PER_BATCH):
            yield pa.record_batch(
                list(np.array(edge_batch, np.int64).T), ["node", "root"]
            )

    return (
        tiles.join(candidates.hint("merge"), "doc_id")
        .select("tile", "root", "text")
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(verify_batches, EDGE_SCHEMA)
    )


def _merge_tile_components(
    members: Iterable[tuple[int, int, bytes]], hasher: MinMaxHash
) -> set[tuple[int, int]]:
    """Merge the components of similar documents in a tile and return (old root, new root) pairs.

    The Hamming distance between parity bitmaps is a lower bound on the sets' symmetric difference.
    Pairs not ruled out by this bound or by set size are compared exactly, closest first.
    """
    _, initial_roots, texts = zip(*members)
    roots = np.array(initial_roots)
    hash_sets = [hasher.shingle_hashes(split_words(text)) for text in texts]
    sizes = np.array([len(hashes) for hashes in hash_sets])
    bitmaps = _parity_bitmaps(hash_sets, BITS_PER_SHINGLE * int(sizes.mean()))
    get_shingles = lru_cache(maxsize=8)(hasher.shingles)
    for index in range(1, len(texts)):
        size, prev_sizes = sizes[index], sizes[:index]
        is_size_compatible = hasher.is_similar(
            np.minimum(prev_sizes, size), np.maximum(prev_sizes, size)
        )
        candidates = np.flatnonzero(
            is_size_compatible & (roots[:index] != roots[index])
        )
        distances = np.bitwise_count(bitmaps[candidates] ^ bitmaps[index]).sum(
            axis=1, dtype=np.int64
        )
        size_sums = sizes[candidates] + size
        may_match = hasher.is_similar(size_sums - distances, size_sums + distances)
        queue = candidates[may_match][distances[may_match].argsort()]
        while len(queue):
            other, queue = queue[0], queue[1:]
            shingles = get_shingles(texts[index])
            other_shingles = get_shingles(texts[other])
            overlap = len(shingles & other_shingles)
            if hasher.is_similar(
                overlap, len(shingles) + len(other_shingles) - overlap
            ):
                min_root, max_root = sorted((roots[index], roots[other]))
                roots[roots == max_root] = min_root
                queue = queue[roots[queue] != min_root]
    return {(old, new) for old, new in zip(initial_roots, roots.tolist()) if old != new}


def _parity_bitmaps(hash_sets: list[np.ndarray], min_bits: int) -> np.ndarray:
    """Build a uint64-packed bitmap per set; a bit is 1 if an odd number of hashes map to it."""
    num_bits = 64 * (min_bits // 64 + 1)
    counts = (
        np.bincount((hashes % num_bits).astype(np.intp), minlength=num_bits)
        for hashes in hash_sets
    )
    return np.stack([np.packbits(count.astype(np.uint8) & 1) for count in counts]).view(
        np.uint64
    )
