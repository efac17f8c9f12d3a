"""Temperature-based source mixing: a source with token share p gets weight p ** exponent.

An exponent of 1 keeps the original proportions, and 0 weights all sources equally.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellcast.functions.numbers import SEED
from wellcast.llm.corpus import deduplicate_by_id
from wellcast.operators.skew import lookup_join
from wellcast.workspace import materialize

BISECTION_ITERATIONS = 60


@dataclass(frozen=True)
class MixTarget:
    """Target entropy, epoch limit and token budget for a mix.

    The mix contains ``budget`` times the corpus's token count. Weights are flattened until their
    entropy is ``entropy`` times that of uniform weights, or until a source would exceed
    ``max_epochs`` epochs, whichever comes first.

    With ``fill``, the budget only limits that flattening, so that one tiny source cannot force all
    others to be downsampled to its size. The mix then contains the most tokens these weights allow
    without any source exceeding ``max_epochs``, which is never less than the budget.
    """

    entropy: float = 0.999
    max_epochs: float = 4.0
    budget: float = 1.0
    seed: int = SEED
    fill: bool = False

    def __post_init__(self) -> None:
        if not (0 <= self.entropy <= 1 and 0 < self.budget <= self.max_epochs):
            raise ValueError(
                "Entropy lies in [0, 1], and the budget in (0, max_epochs]."
            )


def solve_exponent(
    sizes: np.ndarray, source_counts: np.ndarray, target: MixTarget
) -> float:
    """Find the exponent for a target, where ``source_counts[i]`` sources have ``sizes[i]`` tokens.

    Entropy and repetition both increase as the exponent decreases, so a single bisection suffices.
    """

    def exceeds_target(exponent: float) -> bool:
        weights = sizes**exponent / (source_counts @ sizes**exponent)
        entropy = -source_counts @ (weights * np.log(weights))
        epochs = target.budget * (source_counts @ sizes) * (weights / sizes).max()
        return (
            entropy > target.entropy * math.log(source_counts.sum())
            or epochs > target.max_epochs
        )

    low, high = 0.0, 1.0
    for _ in range(BISECTION_ITERATIONS if len(sizes) > 1 else 0):
        mid = (low + high) / 2
        low, high = (mid, high) if exceeds_target(mid) else (low, mid)
    return high


def mix_sources(
    docs: DataFrame,
    token_count: Column | str,
    target: MixTarget = MixTarget(),
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Sample documents to match the target mix, returning one row per sampled document and epoch.

    The columns are ``doc_id``, ``source``, ``n_tokens``, the source's ``weight``, ``epoch``
    (zero-based), ``block`` and ``position``. Sorting by position, which ranges from 0 to 1,
    interleaves the sources' blocks evenly.

    A source of n documents is hashed into about sqrt(n) blocks, so no step groups more than about
    sqrt(n) of its rows. Each epoch reads the blocks in a new order until the source's token budget
    is exhausted. The last block is truncated before the first document that would exceed the
    budget, so sample counts within a source differ by at most one, and a source falls short of its
    budget by less than one document.

    Null is treated as its own source. Rows with a null id or no tokens are dropped, rows are
    deduplicated by id, and empty input gives empty output. Partitioning never affects the result.
    """
    docs = deduplicate_by_id(docs, id_column).select(
        id_column, source_column, token_count
    )
    doc_sizes = materialize(docs.toDF("doc_id", "source", "n_tokens"))
    doc_sizes = doc_sizes.filter(F.col("n_tokens") > 0).withColumn(
        "key", F.to_json(F.struct("source"))
    )
    source_budgets = _compute_source_budgets(doc_sizes, target)
    block = F.pmod(F.xxhash64("doc_id", F.lit(target.seed)), "blocks")
    doc_blocks = lookup_join(doc_sizes, source_budgets, ["key"], "doc_id").withColumn(
        "block", block
    )

    block_schedule = materialize(_schedule_block_epochs(doc_blocks, target.seed))
    samples = lookup_join(doc_blocks, block_schedule, ["key", "block"], "doc_id")
    block_window = Window.partitionBy("key", "block").orderBy(
        F.xxhash64("doc_id", "epoch", F.lit(target.seed)), "doc_id"
    )
    cumulative_tokens = F.col("spent_before") + F.sum("n_tokens").over(block_window)
    partial_block_samples = (
        samples.filter(~F.col("is_whole"))
        .withColumn("is_whole", cumulative_tokens <= F.col("budget"))
        .filter("is_whole")
    )
    position = (F.col("spent_before") / F.col("budget")).alias("position")
    return (
        samples.filter("is_whole")
        .unionByName(partial_block_samples)
        .select("doc_id", "source", "n_tokens", "weight", "epoch", "block", position)
    )


def _compute_source_budgets(doc_sizes: DataFrame, target: MixTarget) -> DataFrame:
    """Compute each source's ``weight``, number of ``blocks``, and token ``size`` and ``budget``.

    Only the distinct sizes are collected to the driver: at most sqrt(2 T) of them for T tokens.
    """
    source_stats = materialize(
        doc_sizes.groupBy("key").agg(
            F.sum("n_tokens").alias("size"),
            F.ceil(F.sqrt(F.count("*"))).alias("blocks"),
        )
    )
    histogram = source_stats.groupBy("size").count().toArrow().sort_by("size")
    sizes, counts = (column.to_numpy().astype(float) for column in histogram.columns)
    exponent = solve_exponent(sizes, counts, target)
    normalizer = counts @ sizes**exponent
    total_tokens = target.budget * (counts @ sizes)
    if target.fill and len(sizes):
        total_tokens = target.max_epochs * normalizer * (sizes / sizes**exponent).min()
    weight = F.try_divide(F.pow("size", exponent), F.lit(float(normalizer)))
    target_tokens = F.round(weight * float(total_tokens)).cast("long")
    budget = F.least(target_tokens, F.floor(F.col("size") * target.max_epochs))
    return source_stats.withColumns({"weight": weight, "budget": budget})


def _schedule_block_epochs(doc_blocks: DataFrame, seed: int) -> DataFrame:
    """Return the (block, epoch) pairs that start within their source's token budget.

    ``is_whole`` indicates whether the entire block fits within the budget.
    """
    last_epoch = F.floor(F.col("budget") / F.col("size")).cast("int")
    epoch_window = Window.partitionBy("key", "epoch").orderBy(
        F.xxhash64("key", "epoch", "block", F.lit(seed)), "block"
    )
    cumulative_tokens = F.col("epoch") * F.col("size") + F.sum("tokens").over(
        epoch_window
    )
    return (
        doc_blocks.groupBy("key", "size", "budget", "block")
        .agg(F.sum("n_tokens").alias("tokens"))
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
        .withColumn("spent_before", cumulative_tokens - F.col("tokens"))
        .withColumn(
            "is_whole", F.col("spent_before") + F.col("tokens") <= F.col("budget")
        )
        .filter(F.col("spent_before") < F.col("budget"))
        .select("key", "block", "epoch", "spent_before", "is_whole")
    )
