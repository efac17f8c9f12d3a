"""Publish the dashboard views for SQL clients.

The filings are scanned twice, to build ``well_totals`` and ``month_totals``. All eight views query
these two rollup tables, so clients never rescan the filings.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellcast.operators import rollups
from wellcast.operators.quality import AUDIT_COUNTS
from wellcast.operators.rollups import OIL, VIEWS, WELLS
from wellcast.session import run_concurrently
from wellcast.sources.published import PublishedTable, publish

_ROLLUP_BUILDERS = {
    "well_totals": rollups.well_totals,
    "month_totals": rollups.month_totals,
}


def publish_views(
    filings_df: DataFrame, output_dir: str, database: str | None = None
) -> None:
    """Write the rollups to ``output_dir`` and create or replace the eight views over them."""
    writes = [
        partial(publish, _ROLLUP_BUILDERS[name](filings_df), f"{output_dir}/{name}")
        for name in _ROLLUP_BUILDERS
    ]
    run_concurrently(filings_df.sparkSession, *writes)
    create_views(filings_df.sparkSession, output_dir, database)
    filings_df.createOrReplaceTempView("produccion")


def create_views(
    spark: SparkSession, views_dir: str, database: str | None = None
) -> None:
    """Create views over the stored rollups: in ``database`` if given, otherwise as temp views."""

    def register_source(name: str) -> str:
        table = PublishedTable(spark, f"{views_dir}/{name}")
        table.read().createOrReplaceTempView(f"wellcast_{name}")
        return (
            f"parquet.{_quote_identifier(table.folders()[0])}"
            if database
            else f"wellcast_{name}"
        )

    well_source, month_source = map(register_source, _ROLLUP_BUILDERS)
    queries = {
        name: rollups.well_view_sql(name, well_source) for name in rollups.WELL_VIEWS
    }
    monthly_views = {
        rollups.MONTHLY_VIEW: rollups.MONTHLY_MEASURES,
        rollups.QUALITY_VIEW: AUDIT_COUNTS,
    }
    for name, columns in monthly_views.items():
        queries[name] = f"SELECT anio, mes, {', '.join(columns)} FROM {month_source}"
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}")
    for name, query in queries.items():
        view_clause = (
            f"VIEW {_quote_identifier(database)}.{name}"
            if database
            else f"TEMPORARY VIEW {name}"
        )
        spark.sql(f"CREATE OR REPLACE {view_clause} AS {query}")


def reconcile_views(spark: SparkSession, database: str | None = None) -> DataFrame:
    """Return each published view's row count and, where available, its oil and well totals."""

    def compute_control_totals(name: str) -> DataFrame:
        view_df = spark.table(f"{database}.{name}" if database else name)
        total_oil, total_wells = (
            F.sum(col) if col in view_df.columns else F.lit(None)
            for col in (OIL, WELLS)
        )
        return view_df.agg(
            F.lit(name).alias("view_name"),
            F.count("*").alias("row_count"),
            total_oil.cast("double").alias("total_petroleo"),
            total_wells.cast("long").alias("total_pozos"),
        )

    return reduce(DataFrame.unionByName, map(compute_control_totals, VIEWS))


def _quote_identifier(identifier: str) -> str:
    return f"`{identifier.replace('`', '``')}`"
