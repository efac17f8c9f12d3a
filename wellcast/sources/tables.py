"""Readers for the input tables in a data directory.

Each table is stored as ``<name>.parquet``, either a file or a directory of files. Two tables also
support other formats:

* ``produccion`` may be the table published by the load job, or the export ``produccion.csv``;
* ``csv_lines`` may be the raw CSV files, in the data directory or its subdirectories.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellcast.schema import TABLE_SCHEMAS
from wellcast.sources.csv_files import read_csv_export, read_csv_lines
from wellcast.sources.documents import list_directory, path_exists
from wellcast.sources.files import compute_file_digests, relative_file_path
from wellcast.sources.published import PublishedTable


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists as Parquet in ``data_dir``."""
    return path_exists(spark, f"{data_dir}/{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def get_filings_path(spark: SparkSession, data_dir: str) -> str:
    """Return the path of the production table in ``data_dir``."""
    for name in ("produccion.parquet", "produccion/_manifest", "produccion.csv"):
        if path_exists(spark, f"{data_dir}/{name}"):
            return f"{data_dir}/{name.removesuffix('/_manifest')}"
    raise FileNotFoundError(
        f"{data_dir} holds no produccion table, as Parquet, loaded or as CSV."
    )


def read_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the production table with its actual schema, so missing columns can be detected."""
    path = get_filings_path(spark, data_dir)
    if path.endswith(".parquet"):
        return spark.read.parquet(path)
    if path.endswith(".csv"):
        return read_csv_export(spark, path)
    return PublishedTable(spark, path).read().drop("file_name", "line_no")


def source_files(spark: SparkSession, path: str) -> DataFrame:
    """List ``file_name``, ``byte_count`` and ``sha256`` for a path from :func:`get_filings_path`.

    Parquet part files get a null digest, because the distribution of rows across files says
    nothing about the data. The row fingerprint identifies the dataset instead.
    """
    if path.endswith(".csv") or list_directory(spark, path) == ["produccion.parquet"]:
        return compute_file_digests(spark, path)
    folders = PublishedTable(spark, path).folders() or [path]
    return spark.read.load(folders, "binaryFile", recursiveFileLookup=True).select(
        relative_file_path(spark, path).alias("file_name"),
        F.col("length").alias("byte_count"),
        F.lit(None).cast("string").alias("sha256"),
    )


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered CSV files as one row per line."""
    if has_table(spark, data_dir, "csv_lines"):
        return read_table(spark, data_dir, "csv_lines")
    return read_csv_lines(spark, data_dir)
