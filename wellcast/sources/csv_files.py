"""CSV readers for filings. Files are identified by their path relative to the input directory."""

import logging

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from wellcast.errors import DataError
from wellcast.functions.csv_text import null_if_missing
from wellcast.functions.numbers import is_finite, to_exact_int
from wellcast.functions.rules import matching_condition_names
from wellcast.operators.skew import lookup_join
from wellcast.schema import SOURCE_TYPES
from wellcast.sources.files import relative_file_path, scan_files
from wellcast.workspace import materialize, materialize_to_parquet

log = logging.getLogger(__name__)

CSV_GLOB = "*.[cC][sS][vV]{,.gz,.bz2}"
MULTI_LINE_SETTING = "spark.wellcast.export.multiLine"

_SPLIT_KEY = ["file_name", "split_start"]


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV files under a directory as ``file_name``, ``line_no`` and ``line_text``.

    Large files are split and read in parallel, so each record must be on a single line. Raises if
    there are no CSV files, so that a wrong path cannot overwrite a table with an empty result.
    """
    raw_df = scan_csv_lines(spark.read, path)
    if raw_df.isEmpty():
        raise FileNotFoundError(f"{path} holds no CSV files.")
    return add_line_numbers(raw_df)


def scan_csv_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read or stream raw lines from plain or compressed ``.csv`` files (case-insensitive)."""
    lines_df = reader.text(path, pathGlobFilter=CSV_GLOB, recursiveFileLookup=True)
    return _with_split_metadata(lines_df, path)


def unread_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the name and size of each file under ``path`` that does not match ``CSV_GLOB``."""
    csv_files_df = scan_files(spark, path, CSV_GLOB).select("file_name")
    all_files_df = scan_files(spark, path).select("file_name", "byte_count")
    return all_files_df.join(csv_files_df, "file_name", "left_anti")


def add_line_numbers(raw_df: DataFrame) -> DataFrame:
    """Add per-file line numbers to the unmodified output of :func:`scan_csv_lines`."""
    lines_df = materialize(_with_read_id(raw_df))
    numbered_df = _number_in_file_order(lines_df, "line_no", restart_by=["file_name"])
    return numbered_df.select(
        "file_name", F.col("line_no").cast("int"), F.col("value").alias("line_text")
    )


def read_csv_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a trusted CSV export as filings, without validating them.

    ``path`` is a file or a directory of files with identical headers. Columns are matched by name,
    missing columns are not added, and ``registro_id`` is the row's position in the export. Invalid
    values become null, and a warning reports their count per column. The export is parsed once and
    staged as Parquet in the shared directory, so later reads get column pruning and filter pushdown.

    Large files are read in splits, so an unclosed quote at the end of a line is an error. Set
    ``spark.wellcast.export.multiLine=true`` on the session to allow line breaks in fields, which
    limits parallelism to one task per file.
    """
    multi_line = spark.conf.get(MULTI_LINE_SETTING, "false").lower() == "true"
    has_unclosed_quote = F.regexp_count("value", F.lit('"')) % 2 == 1
    if (
        not multi_line
        and not spark.read.text(path).filter(has_unclosed_quote).isEmpty()
    ):
        raise DataError(
            f"{path} has records that span lines; set {MULTI_LINE_SETTING}=true."
        )
    reader = spark.read.options(header=True, escape='"', enforceSchema=False)
    raw_df = reader.csv(path, multiLine=multi_line)
    typed_columns, invalid_conditions = {}, {}
    for name, dtype in SOURCE_TYPES.items():
        if name in raw_df.columns:
            text = null_if_missing(F.col(name))
            number = text.try_cast("double")
            numeric_casts = {
                "int": to_exact_int(number),
                "double": F.when(is_finite(number), number),
            }
            typed_columns[name] = numeric_casts.get(dtype, text.try_cast(dtype))
            invalid_conditions[name] = text.isNotNull() & typed_columns[name].isNull()
    parsed_df = _with_split_metadata(raw_df, path).withColumns(
        {"unfit": matching_condition_names(invalid_conditions), **typed_columns}
    )
    staged_df = materialize_to_parquet(
        _with_read_id(parsed_df.select(*_SPLIT_KEY, "unfit", *typed_columns)), "export"
    )
    if (
        invalid_counts := staged_df.select(F.explode("unfit").alias("name"))
        .groupBy("name")
        .count()
        .collect()
    ):
        log.warning(
            "%s has unfit values, which are read as null: %s",
            path,
            dict(sorted(invalid_counts)),
        )
    numbered_df = _number_in_file_order(staged_df, "registro_id", restart_by=[])
    return numbered_df.select("registro_id", *typed_columns)


def _with_split_metadata(df: DataFrame, path: str) -> DataFrame:
    split_start = F.col("_metadata.file_block_start").alias("split_start")
    return df.select(
        "*", relative_file_path(df.sparkSession, path).alias("file_name"), split_start
    )


def _with_read_id(df: DataFrame) -> DataFrame:
    return df.withColumn("read_id", F.monotonically_increasing_id())


def _number_in_file_order(
    df: DataFrame, output_col: str, restart_by: list[str]
) -> DataFrame:
    """Add 1-based row numbers in file order to a materialized file scan, without a shuffle.

    Rows within a split have consecutive ``read_id`` values, so each split only needs an offset
    based on the number of preceding rows. The window runs over one row per split.
    """
    splits_df = df.groupBy(_SPLIT_KEY).agg(
        F.count("*").alias("size"), F.max("read_id").alias("last_id")
    )
    cumulative_count = F.sum("size").over(
        Window.partitionBy(restart_by).orderBy(_SPLIT_KEY)
    )
    offsets_df = materialize(
        splits_df.select(
            *_SPLIT_KEY, (cumulative_count - F.col("last_id")).alias("shift")
        )
    )
    joined_df = lookup_join(df, offsets_df, _SPLIT_KEY, spread_by="read_id")
    return joined_df.withColumn(output_col, F.col("read_id") + F.col("shift"))
