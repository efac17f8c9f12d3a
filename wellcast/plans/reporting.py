"""Helpers for publishing and logging job run summaries."""

import logging

from pyspark.sql import DataFrame, SparkSession

from wellcast.sources.csv_files import unread_files
from wellcast.sources.published import publish

log = logging.getLogger(__name__)

MAX_LOGGED_ROWS = 24


def publish_summary(summary: DataFrame, output_dir: str, name: str) -> None:
    """Write the full summary as JSON Lines under ``name`` and log its first rows."""
    published = publish(summary, f"{output_dir}/{name}", "json")
    for row in published.orderBy(published.columns).take(MAX_LOGGED_ROWS):
        log.info("%s: %s", name, row.asDict())


def report_skipped_files(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    """Write the list of skipped non-CSV files to ``unread_files`` and warn if there are any."""
    skipped_files = publish(
        unread_files(spark, data_dir), f"{output_dir}/unread_files", "json"
    )
    if names := [
        row.file_name
        for row in skipped_files.orderBy("file_name").take(MAX_LOGGED_ROWS)
    ]:
        log.warning(
            "Some files in %s were not read, such as: %s", data_dir, ", ".join(names)
        )
