"""Row-level hashing."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_hash(columns: list[str]) -> list[Column]:
    """Return a 128-bit row hash as two 64-bit columns, ``hash_0`` and ``hash_1``.

    Hashing runs at scan speed, and the probability of a collision among a trillion distinct rows
    is below 1e-14. The hash is not cryptographic. Spark's hash skips nulls, so the null mask is
    hashed too: otherwise a value could move to an adjacent column without changing the hash.
    """
    null_mask = F.array(*[F.isnull(name) for name in columns])
    return [
        F.xxhash64(F.lit(salt), null_mask, *columns).alias(f"hash_{salt}")
        for salt in (0, 1)
    ]
