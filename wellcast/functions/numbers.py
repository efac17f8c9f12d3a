"""Numeric expressions: strict parsing, binning, output rounding and deterministic random values."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42

_PLAIN_DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)\z"
_PLAIN_INTEGER = r"\A[+-]?[0-9]++\z"


def is_finite(value: Column | str) -> Column:
    """Return false for NaN (which Spark sorts above infinity) and infinities. Nulls propagate."""
    value = F.col(value) if isinstance(value, str) else value
    return F.abs(value.cast("double")) < float("inf")


def parse_decimal(text: Column) -> Column:
    """Parse a finite double with no exponent, padding or decimal comma; return null otherwise."""
    value = text.try_cast("double")
    return F.when(is_finite(value) & text.rlike(_PLAIN_DECIMAL), value)


def parse_integer(text: Column) -> Column:
    """Parse digits with an optional sign as a 32-bit integer; return null otherwise."""
    return F.when(text.rlike(_PLAIN_INTEGER), text.try_cast("int"))


def to_exact_int(value: Column) -> Column:
    """Cast ``value`` to a 32-bit integer if the cast is lossless; return null otherwise."""
    int_value = value.try_cast("int")
    return F.when(int_value == value, int_value)


def bin_label(value: Column, upper_bounds: Sequence[float], labels: Sequence) -> Column:
    """Return the label of the first bin whose inclusive upper bound is at least ``value``.

    ``labels`` has one more entry than ``upper_bounds``: the last is for values above all bounds.
    """
    cases = [
        F.when(value <= bound, label) for bound, label in zip(upper_bounds, labels)
    ]
    return F.coalesce(*cases, F.lit(labels[-1]))


def clip_and_round_volume(volume: Column) -> Column:
    """Clip a volume at zero and round half to even to two decimals for output. Nulls propagate."""
    return F.bround(F.when(volume <= 0, 0.0).otherwise(volume), 2)


def deterministic_rand(id_col: str, seed: int = SEED) -> Column:
    """Return a uniform value in [0, 1) that depends only on the row's id and the seed.

    Unlike ``rand``, it is stable across task retries, repartitioning and file layout changes.
    """
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_col), 11) / float(2**53)
