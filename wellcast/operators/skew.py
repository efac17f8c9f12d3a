"""Join strategies for skewed keys: broadcasting, salting and Bloom filtering."""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellcast.functions.literals import complex_literal
from wellcast.functions.numbers import SEED

BROADCAST_ROWS = 500_000
BROADCAST_BYTES = 32 * 2**20

# Row count above which a key is hot. Outside the top MAX_HOT_KEYS, no key exceeds 0.05% of rows.
HOT_KEY_ROWS = 20_000
MAX_HOT_KEYS = 2_000
PROBE_FRACTION = 0.01

# Minimum rows per salt bucket, and maximum buckets per shuffle task for each hot key.
PIECE_ROWS = 1_000
SALT_BUCKETS_PER_TASK = 4

# Bloom filter size in 64-bit words. The false positive rate is about 1% at 3 million keys.
FILTER_WORDS = 500_000


def estimate_salt_buckets(rows: DataFrame, keys: list[str]) -> Column | None:
    """Return an expression for each key's salt bucket count, or ``None`` if no key is hot.

    Hot keys and their row counts are estimated from a sample. The estimates affect only
    partitioning, never results: an undetected hot key is processed by a single task.
    """
    key_hash = F.xxhash64(*[F.col(key).cast("string") for key in keys])
    hot_key_counts = dict(
        rows.select(keys)
        .sample(PROBE_FRACTION, seed=SEED)
        .groupBy(key_hash)
        .agg((F.count("*") / PROBE_FRACTION).alias("weight"))
        .filter(F.col("weight") > HOT_KEY_ROWS)
        .orderBy(F.desc("weight"))
        .take(MAX_HOT_KEYS)
    )
    if not hot_key_counts:
        return None
    max_buckets = SALT_BUCKETS_PER_TASK * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    buckets_by_key = {
        key: min(math.ceil(count / PIECE_ROWS), max_buckets)
        for key, count in hot_key_counts.items()
    }
    num_buckets = complex_literal(buckets_by_key, "map<string, int>")[
        key_hash.cast("string")
    ]
    return F.when(key_hash.isin(list(buckets_by_key)), num_buckets).otherwise(1)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: list[str],
    spread_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join (``inner`` or ``left``) skewed rows to a table of any size with few rows per key.

    Hot keys are salted with a hash of ``spread_by``, and only their ``table`` rows are replicated
    across the salt buckets. Adaptive query execution cannot handle the skew when the table comes
    directly from an aggregation, as it does throughout this library. The merge hint prevents the
    table from being broadcast based on a size estimate.
    """
    table = table.hint("merge")
    num_buckets = estimate_salt_buckets(rows, keys)
    if num_buckets is None:
        return rows.join(table, keys, how)
    salted_rows = rows.withColumn("_salt", F.pmod(F.hash(spread_by), num_buckets))
    replicated_table = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted_rows.join(replicated_table, [*keys, "_salt"], how).drop("_salt")


def has_at_most(rows: DataFrame, count: int) -> bool:
    """Check whether there are at most ``count`` rows, stopping once the limit is exceeded."""
    return not rows.select().offset(count).take(1)


def is_broadcastable() -> Column:
    """Return an aggregate expression that checks the rows' JSON size against the broadcast limit."""
    return (
        F.coalesce(F.sum(F.octet_length(F.to_json(F.struct("*")))), F.lit(0))
        <= BROADCAST_BYTES
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Check whether a table is small enough to broadcast.

    The row count is checked first to avoid serializing a large table to JSON.
    """
    if not has_at_most(table, BROADCAST_ROWS):
        return False
    return table.agg(is_broadcastable()).first()[0]


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored or materialized table if it fits the broadcast limits."""
    return F.broadcast(table) if fits_broadcast(table) else table


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: list[str],
    spread_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Broadcast join to a lookup table, falling back to a salted join if it is too large.

    The table is read twice, so it should be stored or materialized.
    """
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), keys, how)
    return salted_join(rows, table, keys, spread_by, how)


def sift(
    rows: DataFrame, table: DataFrame, keys: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches for the keys in ``table``.

    Uses a fixed-size broadcast Bloom filter, so ``rows`` is not shuffled. Join keys must have the
    same types on both sides.
    """
    key_hash = F.xxhash64(*keys)
    word_index = F.pmod(key_hash, F.lit(FILTER_WORDS))
    one = F.lit(1).cast("long")
    bit_positions = [
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (40, 46, 52, 58)
    ]
    bits = [F.call_function("shiftleft", one, position) for position in bit_positions]
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_filter = F.broadcast(
        table.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_marks"))
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_marks").bitwiseAND(mask) == mask
    )
    return rows.join(bloom_filter, might_contain, "left_semi"), rows.join(
        bloom_filter, might_contain, "left_anti"
    )


def sparse_lookup_join(
    rows: DataFrame, table: DataFrame, keys: list[str], spread_by: Column | str
) -> DataFrame:
    """Left :func:`lookup_join` optimized for few matches. Most unmatched rows skip the shuffle."""
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), keys, "left")
    candidates, unmatched = sift(rows, table, keys)
    joined = salted_join(candidates, table, keys, spread_by, "left")
    return joined.unionByName(unmatched, allowMissingColumns=True)


def anti_join(rows: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
    """Anti join against a stored or materialized table. Most unmatched rows skip the shuffle."""
    if fits_broadcast(table := table.select(keys)):
        return rows.join(F.broadcast(table), keys, "left_anti")
    candidates, unmatched = sift(rows, table, keys)
    return candidates.join(table.hint("merge"), keys, "left_anti").unionByName(
        unmatched
    )
