"""Parse raw CSV lines (``file_name``, ``line_no``, ``line_text``) into typed, validated filings.

Each line is parsed independently against its file's header, so column order can vary between
files and one very large file is no slower than many small ones.
"""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellcast.functions.csv_text import (
    parse_csv_header,
    parse_csv_fields,
    try_cast_field,
    null_if_missing,
)
from wellcast.functions.rules import first_violated_constraint
from wellcast.operators.ordering import with_exclusive_prefix_sum
from wellcast.operators.skew import lookup_join
from wellcast.schema import SOURCE_COLUMNS, SOURCE_TYPES, TRAINING_COLUMNS
from wellcast.workspace import materialize

LINE_KEY = ["file_name", "line_no"]
LINES_PER_BLOCK = 64


def parse_file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's ``header_line`` number, column ``names`` and ``record_count``."""
    files = lines.groupBy("file_name").agg(
        F.min("line_no").alias("header_line"),
        F.min_by("line_text", "line_no").alias("header"),
        F.count_if(F.col("line_text") != "").alias("filled_lines"),
    )
    return files.select(
        "file_name",
        "header_line",
        parse_csv_header(F.col("header")).alias("names"),
        (F.col("filled_lines") - (F.col("header") != "").cast("long")).alias(
            "record_count"
        ),
    )


def build_header_report(lines: DataFrame) -> DataFrame:
    """Report each file's column count, record count and missing training columns."""
    missing = F.array_except(F.lit(sorted(TRAINING_COLUMNS)), "names")
    return parse_file_headers(lines).select(
        "file_name",
        F.size("names").alias("column_count"),
        "record_count",
        missing.alias("missing_columns"),
        (F.size(missing) == 0).alias("is_usable"),
    )


def validate_records(lines: DataFrame) -> DataFrame:
    """Parse lines into typed records, setting ``reason`` and ``line_text`` on rejected ones.

    The reason is the first failed check: ``malformed`` (invalid quoting or wrong field count),
    ``bad_value`` (a field cannot be cast to its type), ``mes_range`` or ``tef_negative``.
    The result is materialized so that accepted and rejected records share a single parse.
    """
    positions = F.transform(
        F.lit(SOURCE_COLUMNS), lambda name: F.array_position("names", name)
    )
    layouts = parse_file_headers(lines).select(
        "file_name",
        "header_line",
        F.size("names").alias("width"),
        positions.cast("array<int>").alias("positions"),
    )
    # A missing column has position 0, so the lookup is out of bounds and returns null.
    ordered_fields = F.transform(
        "positions", lambda pos: null_if_missing(F.get("fields", pos - 1))
    )
    raw_values = {
        name: F.col("texts")[index] for index, name in enumerate(SOURCE_COLUMNS)
    }
    typed = (
        lookup_join(lines, materialize(layouts), ["file_name"], spread_by="line_no")
        .filter((F.col("line_no") > F.col("header_line")) & (F.col("line_text") != ""))
        .withColumn("fields", parse_csv_fields(F.col("line_text")))
        .withColumn("texts", ordered_fields)
        .withColumns(
            {
                name: try_cast_field(raw_values[name], dtype)
                for name, dtype in SOURCE_TYPES.items()
            }
        )
    )
    cast_failures = [
        raw_values[name].isNotNull() & F.col(name).isNull()
        for name, dtype in SOURCE_TYPES.items()
        if dtype != "string"
    ]
    reason = (
        F.when(~F.array_size("fields").eqNullSafe(F.col("width")), "malformed")
        .when(reduce(or_, cast_failures), "bad_value")
        .otherwise(first_violated_constraint())
    )
    rejected_text = F.when(F.col("reason").isNotNull(), F.col("line_text")).alias(
        "line_text"
    )
    validated = typed.withColumn("reason", reason)
    return materialize(
        validated.select(*LINE_KEY, "reason", rejected_text, *SOURCE_COLUMNS)
    )


def get_accepted_records(validated: DataFrame, first_id: int = 1) -> DataFrame:
    """Return the valid records with consecutive IDs assigned in file and line order.

    To avoid sorting wide rows, each ID is derived from a per-block bitmap of accepted lines and
    the number of accepted lines in preceding blocks.
    """
    block = F.floor(F.col("line_no") / LINES_PER_BLOCK)
    accepted = validated.filter(F.col("reason").isNull()).withColumn("block", block)
    bit_index = F.pmod("line_no", LINES_PER_BLOCK)
    line_bit, suffix_mask = (
        F.call_function("shiftleft", F.lit(bits).cast("long"), bit_index)
        for bits in (1, -1)
    )
    blocks = accepted.groupBy("file_name", "block").agg(
        F.bit_or(line_bit).alias("lines")
    )
    blocks = with_exclusive_prefix_sum(
        blocks, ["file_name", "block"], F.bit_count("lines"), "before"
    )
    preceding_bits = F.col("lines").bitwiseAND(F.bitwise_not(suffix_mask))
    record_id = first_id + F.col("before") + F.bit_count(preceding_bits)
    joined = lookup_join(accepted, blocks, ["file_name", "block"], spread_by="line_no")
    return joined.select(record_id.alias("registro_id"), *LINE_KEY, *SOURCE_COLUMNS)


def get_rejected_records(validated: DataFrame) -> DataFrame:
    """Return the rejected records with their raw text and rejection reason."""
    return validated.filter(F.col("reason").isNotNull()).select(
        *LINE_KEY, "reason", "line_text"
    )
