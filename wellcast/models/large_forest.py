"""Random forests for large datasets, using distributed splits near the root and local subtrees.

MLlib shuffles a histogram per node and partition, and deep forests have millions of nodes. Instead:

1. Rows are partitioned into blocks by their binned features. Rows in a block with identical
   features form a *cell*, for which a tree needs only the bootstrap weight and label sum.
2. Nodes with more than ``BRANCH_CELLS`` cells are split using histograms aggregated across blocks.
   Each pass processes one depth level of all trees.
3. The cells of each smaller node are shuffled to a single task, which grows the entire subtree.

Every tree samples from the full dataset, and every split is optimal over all rows that reach it.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wellcast.functions.numbers import is_finite
from wellcast.models import tree_arrays
from wellcast.models.tree_arrays import Growth
from wellcast.operators.skew import estimate_salt_buckets
from wellcast.workspace import materialize, materialize_to_parquet

BLOCK_ROWS = 100_000
BRANCH_CELLS = 250_000
CELLS_PER_TASK = 2_000_000
BLOCKS_PER_TASK = 20
NODES_PER_BATCH = 20

_NODE_SCHEMA = "node long, feature int, level int, gain double, value double, route binary, tree int"
_BLOCK_SCHEMA = "cells long, levels binary, firsts binary, draws binary, labels binary"
_BIN_SCHEMA = "tree long, node long, feature long, level long, weight double, total double, cells long"
_NODE_SAMPLE_SCHEMA = (
    "tree long, node long, levels binary, weights binary, totals binary"
)

# Serialize tree_arrays with the tasks so executors don't need this package installed.
cloudpickle.register_pickle_by_value(tree_arrays)


@dataclass(frozen=True)
class LargeForest:
    """A fitted forest stored as a ``nodes`` table whose size is bounded by the hyperparameters."""

    nodes: DataFrame
    growth: Growth

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        count: int,
        feature_cols: list[str],
        growth: Growth,
        trees: int,
        seed: int,
    ) -> "LargeForest":
        """Fit ``label`` on binned features. ``df`` has ``count`` rows and any partitioning."""
        cores = df.sparkSession.sparkContext.defaultParallelism
        blocks_df = materialize(_build_blocks(df, count, feature_cols, growth, seed))
        cell_count = blocks_df.agg(F.sum("cells")).first()[0]
        # Coalesce so each task pre-aggregates its blocks' histograms before the shuffle.
        blocks_df = blocks_df.coalesce(
            cores * math.ceil(count / (BLOCK_ROWS * BLOCKS_PER_TASK * cores))
        )
        top_nodes = to_arrow_schema(StructType.fromDDL(_NODE_SCHEMA)).empty_table()
        open_nodes = {(tree, 1): cell_count for tree in range(trees)}
        while large_nodes := [
            key for key, size in open_nodes.items() if size > BRANCH_CELLS
        ]:
            layer = _split_large_nodes(
                blocks_df,
                _make_bootstrap_sampler(top_nodes, large_nodes, growth, seed),
                growth,
            ).toArrow()
            top_nodes = pa.concat_tables(
                [top_nodes, layer.select(top_nodes.column_names)]
            )
            for split in layer.select(["tree", "node", "sides"]).to_pylist():
                del open_nodes[split["tree"], split["node"]]
                for child_offset, size in enumerate(split["sides"]):
                    open_nodes[split["tree"], 2 * split["node"] + child_offset] = size
        num_tasks = cores * math.ceil(
            max(sum(open_nodes.values()), 1) / (CELLS_PER_TASK * cores)
        )
        nodes_df = _grow_small_subtrees(
            blocks_df,
            _make_bootstrap_sampler(top_nodes, list(open_nodes), growth, seed),
            growth,
            num_tasks,
        )
        if top_nodes.num_rows:
            nodes_df = nodes_df.unionByName(
                df.sparkSession.createDataFrame(top_nodes).coalesce(1)
            )
        return cls(materialize_to_parquet(nodes_df, "forest"), growth)

    def cut(self, trees: int, depth: int) -> "LargeForest":
        """Return the first ``trees`` trees pruned to ``depth``, identical to a fit of that size."""
        nodes_df = self.nodes.where(
            (F.col("tree") < trees) & (F.col("node") < 2 ** (depth + 1))
        )
        feature = F.when(F.col("node") < 2**depth, F.col("feature")).otherwise(-1)
        return LargeForest(
            nodes_df.withColumn("feature", feature), self.growth._replace(depth=depth)
        )

    def forecast(self, feature_cols: list[str]) -> Column:
        """Return the mean prediction across trees for the given binned feature columns."""
        broadcast_trees = self._trees
        bin_dtype = _bin_dtype(self.growth)

        @F.arrow_udf("double")
        def forest_mean(*columns: pa.Array) -> pa.Array:
            bins = np.array([column.to_numpy() for column in columns], bin_dtype)
            trees = broadcast_trees.value
            total = sum(
                values.take(tree_arrays.traverse_tree(tree, bins))
                for tree, values in trees
            )
            return pa.array(total / len(trees))

        return forest_mean(*feature_cols)

    def shares(self) -> dict[tuple[int, int], float]:
        """Return the mean share of a tree's squared error reduction by split feature and bin."""
        splits_df = self.nodes.where(F.col("feature") >= 0)
        gains_df = splits_df.groupBy("tree", "feature", "level").agg(
            F.sum("gain").alias("gain")
        )
        share = F.col("gain") / F.sum("gain").over(Window.partitionBy("tree"))
        gain_rows = (
            gains_df.withColumn("gain", share)
            .groupBy("feature", "level")
            .sum("gain")
            .collect()
        )
        total_gain = math.fsum(gain for *_, gain in gain_rows)
        return {
            (feature, bin_index): gain / total_gain
            for feature, bin_index, gain in sorted(gain_rows)
        }

    def save(self, path: str) -> None:
        """Write the nodes to a new Parquet directory."""
        self.nodes.write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, growth: Growth, path: str) -> "LargeForest":
        """Load a forest written by :meth:`save`."""
        return cls(spark.read.parquet(path), growth)

    @cached_property
    def _trees(self) -> Broadcast:
        table = self.nodes.drop("level", "gain").toArrow().combine_chunks()
        trees = []
        for _, indices in tree_arrays.group_indices_by_value(table["tree"].to_numpy()):
            tree_nodes = table.take(indices).sort_by("node")
            trees.append(
                (
                    tree_arrays.flatten_tree(tree_nodes, self.growth)[1],
                    tree_nodes["value"].to_numpy(),
                )
            )
        return self.nodes.sparkSession.sparkContext.broadcast(trees)


def _bin_dtype(growth: Growth) -> np.dtype:
    return np.min_scalar_type(max(growth.sizes))


def _build_blocks(
    df: DataFrame, count: int, feature_cols: list[str], growth: Growth, seed: int
) -> DataFrame:
    """Pack each block into one row: per-cell bins and offsets, per-row sampling hashes and labels.

    Skewed feature vectors are salted across several blocks.
    """
    bin_dtype = _bin_dtype(growth)

    def pack_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        block = pa.Table.from_batches(batches)
        bins = np.array([block[name].to_numpy() for name in feature_cols], bin_dtype)
        order = np.lexsort([block["draw"].to_numpy(), *bins])
        bins = bins.take(order, 1)
        cell_offsets = np.flatnonzero(
            np.append(True, (bins[:, 1:] != bins[:, :-1]).any(axis=0))
        )
        arrays = {
            "levels": bins[:, cell_offsets],
            "firsts": cell_offsets,
            "draws": block["draw"].to_numpy()[order],
            "labels": block["label"].to_numpy()[order],
        }
        packed = {name: array.tobytes() for name, array in arrays.items()}
        yield pa.RecordBatch.from_pylist([{"cells": len(cell_offsets), **packed}])

    non_finite_error = F.raise_error(
        F.lit("A forest can learn only from finite values.")
    )
    label = (
        F.when(is_finite("label"), F.col("label"))
        .otherwise(non_finite_error)
        .cast("double")
    )
    row_hash = F.xxhash64(F.lit(seed), "registro_id", "label", *feature_cols)
    salt_buckets = estimate_salt_buckets(df, feature_cols)
    salt = [] if salt_buckets is None else [F.pmod("draw", salt_buckets)]
    return (
        df.select(*feature_cols, row_hash.alias("draw"), label.alias("label"))
        .repartition(math.ceil(count / BLOCK_ROWS), *feature_cols, *salt)
        .mapInArrow(pack_block, _BLOCK_SCHEMA)
    )


def _make_bootstrap_sampler(
    top_nodes: pa.Table, target_nodes: list[tuple[int, int]], growth: Growth, seed: int
) -> Callable:
    """Return a function yielding the sampled cells that reach each target node, per block and tree.

    Each row's bootstrap count for a tree is Poisson(1) distributed and stable across passes.
    Trees with identical splits so far share one traversal, and sample only the blocks they need.
    """
    targets_by_tree: dict[int, set[int]] = {}
    for tree, node in target_nodes:
        targets_by_tree.setdefault(tree, set()).add(node)
    trees_by_structure: dict[tuple, tuple] = {}
    for tree in targets_by_tree:
        nodes, splits = tree_arrays.flatten_tree(
            top_nodes.filter(pc.equal(top_nodes["tree"], tree)), growth
        )
        structure_key = tuple(array.tobytes() for array in splits[1:])
        trees_by_structure.setdefault(structure_key, (nodes, splits, []))[2].append(
            tree
        )
    tree_groups = list(trees_by_structure.values())
    hash_multipliers = {
        tree: np.random.SeedSequence([seed % 2**64, tree]).generate_state(1, np.uint64)
        | 1
        for tree in targets_by_tree
    }
    bin_dtype = _bin_dtype(growth)
    num_features = len(growth.sizes)
    poisson_cdf = np.cumsum(
        [math.exp(-1) / math.factorial(count) for count in range(12)]
    )

    def sample_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        poisson_lookup = np.searchsorted(
            poisson_cdf, (np.arange(2**16) + 0.5) / 2**16
        ).astype(float)
        for block in (block for batch in batches for block in batch.to_pylist()):
            bins = np.frombuffer(block["levels"], bin_dtype).reshape(num_features, -1)
            cell_offsets = np.frombuffer(block["firsts"], np.intp)
            labels = np.frombuffer(block["labels"])
            row_hashes = np.frombuffer(block["draws"], np.uint64)
            hash_buffer = np.empty_like(row_hashes)
            sample_buffer = np.empty_like(labels)
            for nodes, splits, trees in tree_groups:
                cell_groups = tree_arrays.group_indices_by_value(
                    tree_arrays.traverse_tree(splits, bins)
                )
                leaves = [
                    (int(nodes[node_index]), indices)
                    for node_index, indices in cell_groups
                ]
                for tree in trees:
                    if not (
                        target_leaves := [
                            leaf for leaf in leaves if leaf[0] in targets_by_tree[tree]
                        ]
                    ):
                        continue
                    np.right_shift(
                        np.multiply(row_hashes, hash_multipliers[tree], hash_buffer),
                        48,
                        hash_buffer,
                    )
                    poisson_lookup.take(
                        hash_buffer.view(np.int64), out=sample_buffer, mode="wrap"
                    )
                    weights = np.add.reduceat(sample_buffer, cell_offsets)
                    label_sums = np.add.reduceat(
                        np.multiply(sample_buffer, labels, sample_buffer), cell_offsets
                    )
                    for node, indices in target_leaves:
                        if len(
                            indices := indices.take(
                                np.flatnonzero(weights.take(indices) > 0)
                            )
                        ):
                            yield tree, node, bins.take(indices, 1), weights.take(
                                indices
                            ), label_sums.take(indices)

    return sample_cells


def _split_large_nodes(
    blocks_df: DataFrame, sampler: Callable, growth: Growth
) -> DataFrame:
    """Return the best split for each sampled node, with its children's cell counts in ``sides``."""
    bin_schema = to_arrow_schema(StructType.fromDDL(_BIN_SCHEMA))

    def build_histogram(node_sample: tuple) -> tuple:
        tree, node, bins, weights, label_sums = node_sample
        bins_and_sizes = zip(bins.astype(np.intp), growth.sizes)
        sums = [
            [np.bincount(feature_bins, x, size) for x in (weights, label_sums, None)]
            for feature_bins, size in bins_and_sizes
        ]
        bin_weights, bin_label_sums, cell_counts = map(np.concatenate, zip(*sums))
        non_empty = np.flatnonzero(cell_counts)
        keys = (np.full(len(non_empty), key) for key in (tree, node))
        return (
            *keys,
            non_empty,
            bin_weights[non_empty],
            bin_label_sums[non_empty],
            cell_counts[non_empty],
        )

    def emit_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        feature_offsets = np.cumsum([0, *growth.sizes])
        for chunk in batched(map(build_histogram, sampler(batches)), NODES_PER_BATCH):
            tree, node, flat_index, weights, label_sums, cell_counts = map(
                np.concatenate, zip(*chunk)
            )
            feature = np.searchsorted(feature_offsets, flat_index, "right") - 1
            columns = [
                tree,
                node,
                feature,
                flat_index - feature_offsets[feature],
                weights,
                label_sums,
                cell_counts,
            ]
            yield pa.record_batch(columns, schema=bin_schema)

    def find_best_split(key: tuple, histogram: pa.Table) -> pa.Table:
        tree, node = (scalar.as_py() for scalar in key)
        histogram = histogram.sort_by(
            [("feature", "ascending"), ("level", "ascending")]
        )
        column_names = ["feature", "level", "weight", "total", "cells"]
        feature, bins, weights, label_sums, cell_counts = (
            histogram[name].to_numpy() for name in column_names
        )
        indices_by_feature = [
            indices for _, indices in tree_arrays.group_indices_by_value(feature)
        ]
        feature_histograms = [
            (
                np.zeros_like(indices),
                bins[indices],
                weights[indices],
                label_sums[indices],
            )
            for indices in indices_by_feature
        ]
        split = tree_arrays.split_nodes(np.array([node]), feature_histograms, growth)
        [row], child_sizes = split.to_pylist(), []
        if row["feature"] >= 0:
            indices = indices_by_feature[row["feature"]]
            goes_right = np.unpackbits(
                np.frombuffer(row["route"], np.uint8), bitorder="little"
            )
            child_sizes = (
                np.bincount(goes_right[bins[indices]], cell_counts[indices])
                .astype(int)
                .tolist()
            )
        split = split.append_column("tree", pa.array([tree], pa.int32()))
        return split.append_column(
            "sides", pa.array([child_sizes], pa.list_(pa.int64()))
        )

    return (
        blocks_df.mapInArrow(emit_histograms, _BIN_SCHEMA)
        .groupBy("tree", "node", "feature", "level")
        .agg(*[F.sum(name).alias(name) for name in ("weight", "total", "cells")])
        .groupBy("tree", "node")
        .applyInArrow(find_best_split, f"{_NODE_SCHEMA}, sides array<long>")
    )


def _grow_small_subtrees(
    blocks_df: DataFrame, sampler: Callable, growth: Growth, num_tasks: int
) -> DataFrame:
    """Grow the subtree rooted at each sampled node and return all nodes, including the roots."""
    bin_dtype = _bin_dtype(growth)
    num_features = len(growth.sizes)
    sample_schema = to_arrow_schema(StructType.fromDDL(_NODE_SAMPLE_SCHEMA))

    def pack_sample(node_sample: tuple) -> tuple:
        tree, node, bins, weights, label_sums = node_sample
        return (
            tree,
            node,
            bins.tobytes(),
            weights.astype(np.uint32).tobytes(),
            label_sums.tobytes(),
        )

    def emit_samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(map(pack_sample, sampler(batches)), NODES_PER_BATCH):
            yield pa.record_batch(list(zip(*chunk)), schema=sample_schema)

    def build_subtree(key: tuple, samples: pa.Table) -> pa.Table:
        tree, node = (scalar.as_py() for scalar in key)
        columns = samples.to_pydict()
        bins = [
            np.frombuffer(buffer, bin_dtype).reshape(num_features, -1)
            for buffer in columns["levels"]
        ]
        weights = np.frombuffer(b"".join(columns["weights"]), np.uint32).astype(float)
        label_sums = np.frombuffer(b"".join(columns["totals"]))
        layers = tree_arrays.grow_subtree(
            node, np.hstack(bins), weights, label_sums, growth
        )
        nodes = pa.concat_tables(layers).combine_chunks()
        return nodes.append_column(
            "tree", pa.array(np.full(nodes.num_rows, tree, np.int32))
        )

    samples_df = blocks_df.mapInArrow(emit_samples, _NODE_SAMPLE_SCHEMA).repartition(
        num_tasks, "tree", "node"
    )
    return samples_df.groupBy("tree", "node").applyInArrow(build_subtree, _NODE_SCHEMA)
