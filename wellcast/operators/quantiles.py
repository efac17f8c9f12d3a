"""Exact order statistics and quantiles for groups of any size.

Spark's exact ``percentile`` collects all distinct values of a group in one task. These functions use
iterative histogram refinement instead: a coarse histogram locates the bin containing the target
rank, and only that bin is subdivided, until it contains a single distinct value. Every pass is a
plain aggregation with a map-side combine. A few thousand rows need one pass, millions need two, and
a trillion need three or four. No window spans more than one histogram.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellcast.functions.numbers import is_finite
from wellcast.operators.skew import is_broadcastable, salted_join
from wellcast.workspace import materialize

# Buckets per factor of e in the initial log-scale histogram. All doubles fit in 91,000 buckets.
BUCKETS_PER_LOG_UNIT = 64
CELLS_PER_PASS = 50_000


def compute_order_statistics(
    df: DataFrame,
    keys: list[str],
    value: Column,
    ranks: Column,
    count: int | None = None,
    copies: Column | int = 1,
) -> DataFrame:
    """Return each group's finite value count ``n`` and the ``value`` at each requested ``rank``.

    ``ranks`` is an array of ranks between 1 and ``n``, and may reference that column. Keys must not
    be null. ``df`` is scanned once per pass, so it should be stored or materialized. Pass ``count``,
    an upper bound on group size, to skip the initial row count. ``copies`` is each row's frequency
    weight.
    """
    value_col = F.col("value")
    log_bucket = F.signum(value_col) * F.ceil(
        F.log1p(F.abs(value_col)) * BUCKETS_PER_LOG_UNIT
    )
    values = (
        df.select(
            *keys, value.cast("double").alias("value"), F.lit(copies).alias("copies")
        )
        .filter(is_finite(value_col))
        .withColumn("band", log_bucket.cast("int"))
    )
    is_single_pass = (df.count() if count is None else count) <= CELLS_PER_PASS
    bins = (
        _aggregate_bins(values, [*keys, "value" if is_single_pass else "band"])
        .withColumns(
            {
                "n": F.sum("size").over(Window.partitionBy(keys)),
                "below": _count_below(keys),
            }
        )
        .withColumn("rank", F.explode(F.array_distinct(ranks)))
        .filter(_contains_rank())
    )
    has_converged = is_single_pass
    while not has_converged:
        bins = materialize(bins)
        unresolved_bins = bins.filter(F.col("low") < F.col("high"))
        max_bin_size, can_broadcast = unresolved_bins.agg(
            F.max("size"), is_broadcastable()
        ).first()
        if max_bin_size is not None:
            bins = _refine_bins(values, bins, keys, can_broadcast)
        has_converged = max_bin_size is None or max_bin_size <= CELLS_PER_PASS
    return bins.select(*keys, "n", "rank", F.col("low").alias("value"))


def compute_exact_quantiles(
    df: DataFrame,
    keys: list[str],
    value: Column,
    parts: int,
    count: int | None = None,
    copies: Column | int = 1,
) -> DataFrame:
    """Return ``n`` and the ``quantiles`` splitting each group into equal parts, including min and max.

    Quantile p is linearly interpolated at position p·(n − 1). Positions use integer
    arithmetic, so a quantile that falls on a data point equals that value exactly.
    """
    indices = F.sequence(F.lit(0), F.lit(parts))

    def get_lower_rank(index: Column) -> Column:
        return F.call_function("div", index * (F.col("n") - 1), F.lit(parts)) + 1

    def get_upper_rank(index: Column) -> Column:
        return F.least(get_lower_rank(index) + 1, F.col("n"))

    def interpolate(index: Column) -> Column:
        low = F.col("by_rank")[get_lower_rank(index)]
        high = F.col("by_rank")[get_upper_rank(index)]
        return low + (high - low) * (index * (F.col("n") - 1) % parts / parts)

    bounding_ranks = F.concat(
        F.transform(indices, get_lower_rank), F.transform(indices, get_upper_rank)
    )
    return (
        compute_order_statistics(df, keys, value, bounding_ranks, count, copies)
        .groupBy(*keys, "n")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("rank", "value"))).alias(
                "by_rank"
            )
        )
        .select(*keys, "n", F.transform(indices, interpolate).alias("quantiles"))
    )


def join_values_to_bins(
    values: DataFrame, cells: DataFrame, keys: list[str], are_small: bool
) -> DataFrame:
    """Join values to the histogram bins in ``cells`` on ``keys`` and ``band``.

    The bins are broadcast if ``are_small``; otherwise equal values are pre-aggregated for a salted join.
    """
    if are_small:
        return values.join(F.broadcast(cells), [*keys, "band"])
    value_counts = values.groupBy(*keys, "band", "value").agg(
        F.sum("copies").alias("copies")
    )
    return salted_join(
        materialize(value_counts), cells, [*keys, "band"], spread_by="value"
    )


def _refine_bins(
    values: DataFrame, cells: DataFrame, keys: list[str], are_small: bool
) -> DataFrame:
    """Replace each bin that has multiple distinct values with the sub-bin containing its target rank."""
    value_col = F.col("value")
    low = F.col("low")
    high = F.col("high")
    equal_width_bin = F.floor((value_col - low) / (high - low) * CELLS_PER_PASS)
    binned_values = (
        join_values_to_bins(values, cells.filter(low < high), keys, are_small)
        .filter(value_col.between(low, high))
        .withColumn(
            "cell",
            F.when(F.col("size") <= CELLS_PER_PASS, value_col).otherwise(
                equal_width_bin
            ),
        )
    )
    refined_bins = (
        _aggregate_bins(binned_values, [*keys, "band", "n", "rank", "below", "cell"])
        .withColumn("below", F.col("below") + _count_below([*keys, "rank"]))
        .filter(_contains_rank())
    )
    return cells.filter(low == high).unionByName(refined_bins.drop("cell"))


def _aggregate_bins(values: DataFrame, bin_keys: list[str]) -> DataFrame:
    return values.groupBy(bin_keys).agg(
        F.sum("copies").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )


def _count_below(histogram_keys: list[str]) -> Column:
    """Count the values in all lower bins of the same histogram."""
    return F.sum("size").over(
        Window.partitionBy(histogram_keys).orderBy("low")
    ) - F.col("size")


def _contains_rank() -> Column:
    return (F.col("rank") - F.col("below")).between(1, F.col("size"))
