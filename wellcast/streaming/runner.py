"""Helpers for reading tables as streams and running micro-batch handlers."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from wellcast.errors import DataError
from wellcast.functions.dates import week_start
from wellcast.schema import TABLE_SCHEMAS
from wellcast.sources.documents import PublishedDocument
from wellcast.sources.published import PublishedTable
from wellcast.sources.tables import has_table
from wellcast.workspace import materialize

BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class Pace:
    """Batch size and trigger settings. By default a stream processes all available data and stops.

    ``files_per_batch`` limits the micro-batch size, and so the work lost on interruption; ``None``
    reads all files in one batch. ``every`` is a trigger interval, such as ``"5 minutes"``, that
    keeps the stream running.
    """

    files_per_batch: int | None = 1_000
    every: str | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a file stream reader configured with these options.

        Overrides ``maxFileAge`` because by default Spark ignores files last modified more than a
        week before the newest one.
        """
        rate_limit = (
            {"maxFilesPerTrigger": self.files_per_batch} if self.files_per_batch else {}
        )
        return spark.readStream.options(maxFileAge="36500d", **rate_limit)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, options: Pace
) -> DataFrame:
    """Read a table as a file stream with its declared schema. Raises if the table is missing."""
    if not has_table(spark, data_dir, name):
        raise FileNotFoundError(f"{data_dir} holds no table {name} to stream.")
    # Use a glob pattern so that the path can match a single file as well as a directory.
    return (
        options.reader(spark)
        .schema(TABLE_SCHEMAS[name])
        .parquet(f"{data_dir}/{{{name}.parquet}}")
    )


def run_stream(
    stream: DataFrame, handler: BatchHandler, output_dir: str, options: Pace
) -> None:
    """Run ``handler`` on each micro-batch, resuming from the checkpoint in ``output_dir``."""

    def process_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            handler(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    query = (
        stream.writeStream.foreachBatch(process_cached_batch)
        .option("checkpointLocation", f"{output_dir}/progress")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_filing_stream(
    spark: SparkSession,
    data_dir: str,
    columns: list[str],
    handler: BatchHandler,
    output_dir: str,
    options: Pace,
    beside: DataFrame | None = None,
) -> None:
    """Run ``handler`` on ``columns`` of incoming filings, unioned with the ``beside`` stream if given.

    For a table written by the load job, stream its manifest versions and resolve each to the rows
    it added. This avoids reprocessing rows that were only rewritten by compaction.
    """
    source_table = PublishedTable(spark, f"{data_dir}/produccion")
    if has_table(spark, data_dir, "produccion") or not source_table.exists():
        stream = stream_table(spark, data_dir, "produccion", options).select(columns)
    else:
        reader = options.reader(spark).schema("version long")
        stream = reader.json(f"{source_table.path}/_manifest/*.json", multiLine=True)
        handler = _with_resolved_filings(source_table, columns, handler, output_dir)
    if beside is not None:
        stream = beside.unionByName(stream, allowMissingColumns=True)
    run_stream(stream, handler, output_dir, options)


def with_deduplication(handler: BatchHandler, output_dir: str) -> BatchHandler:
    """Wrap a handler to deduplicate scoring rows by ``row_id``, keeping the first occurrence.

    Duplicates have the same ``sent_at``, so only IDs from the batch's weeks are looked up, and
    duplicates within a batch are dropped before the shuffle. IDs are recorded after the handler
    finishes, so an interrupted batch is retried with the same rows.
    """

    def process_new_rows(batch_df: DataFrame, batch_id: int) -> None:
        seen_ids_table = PublishedTable(
            batch_df.sparkSession, f"{output_dir}/seen", week_start("sent_at")
        )
        deduped_df = batch_df.distinct()
        if seen_ids_table.exists():
            deduped_df = deduped_df.join(
                seen_ids_table.read(seen_ids_table.periods_of(batch_df)),
                "row_id",
                "left_anti",
            )
        deduped_df = materialize(deduped_df)
        handler(deduped_df, batch_id)
        seen_ids_table.append(deduped_df.select("row_id", "sent_at"), batch_id)

    return process_new_rows


def _with_resolved_filings(
    source_table: PublishedTable,
    columns: list[str],
    handler: BatchHandler,
    output_dir: str,
) -> BatchHandler:
    """Wrap a handler to replace each manifest version in a batch with the filings it added."""
    load_state = PublishedDocument(source_table.spark, f"{output_dir}/followed_load")
    if not load_state.version():
        load_state.publish({"version": source_table.replaced_in()})

    def process_versions(batch_df: DataFrame, batch_id: int) -> None:
        table = PublishedTable(batch_df.sparkSession, source_table.path)
        if table.replaced_in() != load_state.read()["version"]:
            raise DataError(
                f"{table.path} was loaded anew; give the stream a new output folder."
            )
        is_manifest_row = F.col("version").isNotNull()
        filings_df = table.arrivals(
            [row.version for row in batch_df.filter(is_manifest_row).collect()]
        )
        passthrough_df = batch_df.filter(~is_manifest_row).drop("version")
        handler(
            filings_df.select(columns).unionByName(
                passthrough_df, allowMissingColumns=True
            ),
            batch_id,
        )

    return process_versions
