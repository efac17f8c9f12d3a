"""Row numbering, ranking and lag operators that avoid sorting a large group in a single task."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellcast.functions.literals import complex_literal
from wellcast.operators.skew import has_at_most, estimate_salt_buckets
from wellcast.workspace import materialize

ONE_TASK_ROWS = 20_000

SortOrder = list[Column | str]


def order_by_score_desc(score: str, *tiebreakers: str) -> SortOrder:
    """Return a sort order by descending score, then ascending tiebreakers, with nulls last.

    Scores are rounded to six decimals so that floating-point summation order cannot break a tie.
    """
    return [
        F.round(score, 6).desc_nulls_last(),
        *[F.asc_nulls_last(name) for name in tiebreakers],
    ]


def with_row_number(df: DataFrame, order: SortOrder, name: str) -> DataFrame:
    """Add consecutive 1-based row numbers to a DataFrame of any size. ``order`` must have no ties.

    Rows are range-partitioned, numbered within each partition, then offset by the total row count
    of the preceding partitions. Only one row per partition is collected to the driver.
    """
    sorted_df = materialize(
        df.orderBy(order).withColumns(
            {"_slice": F.spark_partition_id(), name: F.monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_slice").agg(F.min(name), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    next_row_number = 1
    for partition_id, first_id, row_count in partition_stats:
        offsets[partition_id] = next_row_number - first_id
        next_row_number += row_count
    offset = F.get(complex_literal(offsets, "array<bigint>"), "_slice")
    return sorted_df.withColumn(name, F.col(name) + offset).drop("_slice")


def with_exclusive_prefix_sum(
    df: DataFrame, order: SortOrder, amount: Column, name: str
) -> DataFrame:
    """Add the sum of an integer ``amount`` over all preceding rows. ``order`` must have no ties.

    As in :func:`with_row_number`, each range partition is processed independently and then offset.
    """
    sorted_df = materialize(
        df.orderBy(order).withColumn("_slice", F.spark_partition_id())
    )
    totals = dict(sorted_df.groupBy("_slice").agg(F.sum(amount)).collect())
    offsets = [
        0,
        *accumulate(totals.get(index, 0) for index in range(max(totals, default=0))),
    ]
    local_prefix_sum = (
        F.sum(amount).over(Window.partitionBy("_slice").orderBy(order)) - amount
    )
    offset = F.get(complex_literal(offsets, "array<bigint>"), "_slice")
    return sorted_df.withColumn(name, offset + local_prefix_sum).drop("_slice")


def rank_rows(df: DataFrame, **sort_orders: SortOrder) -> DataFrame:
    """Add one rank column per keyword argument to an aggregated DataFrame.

    Small inputs are ranked in a single task; larger ones use :func:`with_row_number`.
    """
    ranked = materialize(df)
    is_small = has_at_most(ranked, ONE_TASK_ROWS)
    for name, order in sort_orders.items():
        if is_small:
            ranked = _number_rows_single_partition(ranked, order, name)
        else:
            ranked = with_row_number(ranked, order, name).withColumn(
                name, F.col(name).cast("int")
            )
    return ranked


def get_top_rows(df: DataFrame, order: SortOrder, count: int) -> DataFrame:
    """Return the top ``count`` rows, rank (``puesto``) first. Each task keeps only its local top N."""
    top_rows = _number_rows_single_partition(
        df.orderBy(order).limit(count), order, "puesto"
    )
    return top_rows.select("puesto", *df.columns)


def with_previous_value(
    df: DataFrame, keys: list[str], order: SortOrder, value: Column, name: str
) -> DataFrame:
    """Add the ``value`` of the preceding row with the same keys. ``order`` must have no ties.

    Rows with hot keys are numbered and split into blocks. The last row of each block is copied
    into the next one, so blocks can be processed independently.
    """
    lag_value = F.lag(value).over(Window.partitionBy(keys).orderBy(order))
    salt_buckets = estimate_salt_buckets(df, keys)
    if salt_buckets is None:
        return df.withColumn(name, lag_value)

    is_hot_key = salt_buckets > 1
    block_id = F.floor(F.col("_position") / ONE_TASK_ROWS)
    next_row_block_id = F.floor((F.col("_position") + 1) / ONE_TASK_ROWS)
    block_window = Window.partitionBy(*keys, "_block").orderBy("_position")
    hot_key_rows = (
        with_row_number(df.filter(is_hot_key), [*keys, *order], "_position")
        .withColumn("_block", F.explode(F.sequence(block_id, next_row_block_id)))
        .withColumn(name, F.lag(value).over(block_window))
        .filter(F.col("_block") == block_id)
        .drop("_position", "_block")
    )
    return df.filter(~is_hot_key).withColumn(name, lag_value).unionByName(hot_key_rows)


def _number_rows_single_partition(
    df: DataFrame, order: SortOrder, name: str
) -> DataFrame:
    """Add 1-based row numbers in a single partition, where monotonic IDs are consecutive from zero."""
    sorted_df = df.coalesce(1).sortWithinPartitions(order)
    return sorted_df.withColumn(name, (F.monotonically_increasing_id() + 1).cast("int"))
