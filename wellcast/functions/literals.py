"""Convert Python values to typed literal columns."""

import json
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def complex_literal(value: Any, data_type: str) -> Column:
    """Convert a list, dict or ``None`` to an array, map or struct literal, nested to any depth.

    Unlike ``lit``, this takes one JVM call regardless of the value's size, and preserves the type
    of empty values. The optimizer constant-folds it into a plain literal.
    """
    if value is None:
        return F.lit(None).cast(data_type)
    return F.from_json(F.lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})


def create_literal_df(
    spark: SparkSession, rows: list[dict[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame that needs no Python worker to evaluate. Pass dates as strings."""
    values = complex_literal(rows, f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(values))
