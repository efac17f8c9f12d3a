"""Streaming jobs for filings: ingestion, upserts, data quality monitoring and lag features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellcast.functions.dates import month_start
from wellcast.functions.rules import first_violated_constraint, has_full_key
from wellcast.operators.csv_records import (
    get_accepted_records,
    validate_records,
    get_rejected_records,
)
from wellcast.operators.panel import (
    build_panel,
    explode_adjacent_months,
    compute_prepared_changes,
    split_upserts_and_deletes,
)
from wellcast.operators.quality import audit_months, count_defects, extended_audit
from wellcast.operators.revisions import get_latest_updates, get_effective_updates
from wellcast.plans.reporting import report_skipped_files
from wellcast.schema import FILING_KEY, LAGGED_MEASURES, PANEL_KEY
from wellcast.sources.csv_files import add_line_numbers, scan_csv_lines
from wellcast.sources.published import PublishedTable
from wellcast.sources.tables import has_table
from wellcast.streaming.runner import Pace, run_filing_stream, run_stream, stream_table
from wellcast.workspace import materialize, resolve_output_dir

# Each batch assigns filing IDs from its own range, above all previously loaded IDs.
IDS_PER_BATCH = 10**12


def stream_ingest_csv_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Append valid records from new CSV files to ``produccion`` and invalid ones to ``quarantine``.

    Files arrive complete, either in the data directory or in its ``csv_lines`` table. In that table
    one CSV file may span several Parquet files, so each batch reads all available files. The output
    directory may already contain a full load. Non-CSV files are listed in ``unread_files``. Returns
    the record counts and total accepted oil production per file.
    """
    output_dir = resolve_output_dir(spark, output_dir, "ingest-stream")
    accepted_table = PublishedTable(spark, f"{output_dir}/produccion", month_start())
    quarantine_table = PublishedTable(spark, f"{output_dir}/quarantine")
    files_table = PublishedTable(spark, f"{output_dir}/files")
    if has_table(spark, data_dir, "csv_lines"):
        lines_stream = stream_table(
            spark, data_dir, "csv_lines", Pace(files_per_batch=None)
        )
    else:
        lines_stream = scan_csv_lines(pace.reader(spark), data_dir)
        report_skipped_files(spark, data_dir, output_dir)

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines_df = (
            batch_df if "line_no" in batch_df.columns else add_line_numbers(batch_df)
        )
        validated_df = validate_records(lines_df)
        accepted_table.append(
            get_accepted_records(validated_df, (batch_id + 1) * IDS_PER_BATCH), batch_id
        )
        quarantine_table.append(get_rejected_records(validated_df), batch_id)
        files_table.append(lines_df.select("file_name").distinct(), batch_id)
        if pace.every and lines_df is not batch_df:
            report_skipped_files(spark, data_dir, output_dir)

    run_stream(lines_stream, ingest_batch, output_dir, pace)
    accepted_df = accepted_table.read().select(
        "file_name", "prod_pet", F.lit(True).alias("is_stored")
    )
    return (
        accepted_df.unionByName(
            quarantine_table.read().select("file_name", "reason"), True
        )
        .unionByName(files_table.read(), True)
        .groupBy("file_name")
        .agg(
            F.count("is_stored").alias("accepted"),
            F.count("reason").alias("rejected"),
            F.sum("prod_pet").alias("produccion_petroleo"),
        )
    )


def stream_upsert_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Upsert the last sent update per well and month into ``current``, regardless of arrival order.

    Updates with an incomplete key or a constraint violation go to ``quarantine`` with the reason.
    """
    output_dir = resolve_output_dir(spark, output_dir, "upsert-stream")
    updates_stream = stream_table(spark, data_dir, "monthly_updates", pace)
    current_table = PublishedTable(spark, f"{output_dir}/current", month_start())
    current_table.create_if_absent(updates_stream.schema)
    quarantine_table = PublishedTable(spark, f"{output_dir}/quarantine")
    reason = F.when(~has_full_key(), "missing_key").otherwise(
        first_violated_constraint()
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine_table.append(
            batch_df.withColumn("reason", reason).filter(reason.isNotNull()), batch_id
        )
        updates_df = materialize(get_latest_updates(batch_df.filter(reason.isNull())))
        existing_df = current_table.read_keys(updates_df, FILING_KEY)
        current_table.upsert(get_effective_updates(existing_df, updates_df), FILING_KEY)

    run_stream(updates_stream, upsert_batch, output_dir, pace)
    return current_table.read().drop("sent_at")


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Incrementally maintain exact monthly data quality counts in ``audit`` as filings arrive.

    Distinct well counts are not additive across batches, so each batch stores its counts per well
    and month in ``tallies``. Later batches look up their wells there and add the delta to the audit.
    """
    output_dir = resolve_output_dir(spark, output_dir, "quality-stream")
    counts_table = PublishedTable(spark, f"{output_dir}/tallies", month_start())
    audit_table = PublishedTable(spark, f"{output_dir}/audit", month_start())

    def update_audit(batch_df: DataFrame, batch_id: int) -> None:
        batch_counts_df = materialize(count_defects(batch_df))
        if not audit_table.holds_batch(batch_id):
            months = audit_table.periods_of(batch_counts_df)
            audit_df = audit_months(batch_counts_df)
            if counts_table.exists():
                audit_df = extended_audit(
                    audit_table.read(months), counts_table.read(months), batch_counts_df
                )
            audit_table.replace_periods(audit_df, months, batch_id)
        counts_table.append(batch_counts_df, batch_id)

    audit_columns = [*FILING_KEY, "prod_pet", "tef"]
    run_filing_stream(spark, data_dir, audit_columns, update_audit, output_dir, pace)
    return audit_table.read()


def stream_lag_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain oil production and its lags per well-month in ``features``, in any arrival order.

    A filing inserts, updates or deletes the rows for its own month and the next. Processed filings
    are stored in ``filings``, and are appended only after the features have been updated.
    """
    output_dir = resolve_output_dir(spark, output_dir, "lag-stream")
    filings_table = PublishedTable(spark, f"{output_dir}/filings", F.col("fecha"))
    features_table = PublishedTable(spark, f"{output_dir}/features", F.col("fecha"))

    def update_lag_features(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = materialize(build_panel(batch_df, LAGGED_MEASURES))
        filings_table.create_if_absent(incoming_df.schema)
        existing_df = filings_table.read_keys(
            explode_adjacent_months(incoming_df), PANEL_KEY
        )
        changes_df = compute_prepared_changes(
            existing_df, incoming_df, ["registro_id"], labels=[]
        )
        upserts_df, deletes_df = split_upserts_and_deletes(materialize(changes_df))
        features_table.upsert(upserts_df, PANEL_KEY, deleting=deletes_df)
        filings_table.append(incoming_df, batch_id)

    required_columns = ["registro_id", *FILING_KEY, *LAGGED_MEASURES]
    run_filing_stream(
        spark, data_dir, required_columns, update_lag_features, output_dir, pace
    )
    return features_table.read()
