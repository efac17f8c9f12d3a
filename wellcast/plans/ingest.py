"""CSV ingestion, validation and fingerprinting jobs for the production table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellcast.functions.dates import month_start
from wellcast.operators.csv_records import (
    get_accepted_records,
    validate_records,
    build_header_report,
    get_rejected_records,
)
from wellcast.operators.fingerprints import (
    compute_file_fingerprints,
    compute_table_fingerprints,
    with_canonical_file_name,
)
from wellcast.operators.quality import find_constraint_violations, fail_if_any
from wellcast.plans.reporting import report_skipped_files
from wellcast.session import run_concurrently
from wellcast.sources.csv_files import CSV_GLOB, scan_csv_lines, unread_files
from wellcast.sources.documents import PublishedDocument
from wellcast.sources.files import compute_file_digests
from wellcast.sources.published import PublishedTable, publish
from wellcast.sources.tables import has_table, read_deliveries, read_filings
from wellcast.sources.views import publish_views
from wellcast.workspace import resolve_output_dir

log = logging.getLogger(__name__)


def load_production_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
    database: str | None = None,
) -> DataFrame:
    """Overwrite the production table with the valid records from the input files.

    Records are numbered by file name and line and written to ``produccion``, partitioned by month.
    Rejected records go to ``quarantine``, skipped non-CSV file names to ``unread_files`` and row
    counts to ``summary``. With ``strict``, any rejected record or skipped file fails the load
    before anything is written. Dashboard views are published over the new table, in the catalog's
    ``database`` if provided. The output directory can be used as ``data_dir`` for other jobs.
    """
    output_dir = resolve_output_dir(spark, output_dir, "load")
    is_file_source = not has_table(spark, data_dir, "csv_lines")
    if strict and is_file_source:
        fail_if_any(
            unread_files(spark, data_dir), "Some delivered files are no CSV files"
        )
    validated_records = validate_records(read_deliveries(spark, data_dir))
    if strict:
        fail_if_any(
            get_rejected_records(validated_records), "Some records cannot be loaded"
        )
    if is_file_source:
        report_skipped_files(spark, data_dir, output_dir)
    quarantined_count, accepted_df = run_concurrently(
        spark,
        lambda: publish(
            get_rejected_records(validated_records), f"{output_dir}/quarantine"
        ).count(),
        lambda: get_accepted_records(validated_records),
    )

    table = PublishedTable(spark, f"{output_dir}/produccion", month_start())
    table.replace(accepted_df)
    stored_df = table.read()
    stored_count, _ = run_concurrently(
        spark, stored_df.count, lambda: publish_views(stored_df, output_dir, database)
    )

    summary = {"stored_rows": stored_count, "quarantined_rows": quarantined_count}
    PublishedDocument(spark, f"{output_dir}/summary").publish(summary)
    log.info("Loaded %s: %s", table.path, summary)
    return stored_df


def check_csv_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which input files are missing required training columns, before they are loaded."""
    return build_header_report(read_deliveries(spark, data_dir))


def quarantine_csv_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write records that fail validation to ``quarantine`` so data providers can correct them."""
    output_dir = resolve_output_dir(spark, output_dir, "csv-quarantine")
    rejected_df = get_rejected_records(
        validate_records(read_deliveries(spark, data_dir))
    )
    return publish(rejected_df, f"{output_dir}/quarantine")


def check_constraint_violations(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return stored filings with an invalid month or negative operating days.

    With ``strict``, fail if any are found.
    """
    violations_df = find_constraint_violations(read_filings(spark, data_dir))
    if strict:
        fail_if_any(violations_df, "Some filings break the table's constraints")
    return violations_df


def fingerprint_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the SHA-256 hash of each input file, which also identifies duplicate deliveries.

    Files read directly from ``data_dir`` are hashed from their raw bytes.
    """
    if has_table(spark, data_dir, "csv_lines"):
        return compute_file_fingerprints(read_deliveries(spark, data_dir))
    lines_by_file = scan_csv_lines(spark.read, data_dir).groupBy("file_name")
    line_counts_df = lines_by_file.agg(F.count("*").alias("line_count"))
    digests_df = compute_file_digests(spark, data_dir, CSV_GLOB).join(
        line_counts_df, "file_name", "left"
    )
    return with_canonical_file_name(digests_df.fillna(0, ["line_count"]))


def fingerprint_table_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each month's filings, so that two versions of the table can be compared."""
    return compute_table_fingerprints(read_filings(spark, data_dir), ["anio", "mes"])


def fingerprint_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint the whole table as training does, to check whether a bundle was trained on it."""
    return compute_table_fingerprints(read_filings(spark, data_dir), keys=[])
