"""Jobs that incrementally update tables from revised filings and the monthly feed.

The jobs that apply the feed build their table from ``produccion`` only if it does not exist in
``output_dir`` yet, or if ``rebuild`` is set, as it should be after a full load. Otherwise they read
only the months affected by the feed and write only the changed rows. The feed contains all updates
since the last full load.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellcast.functions.dates import is_in_periods, month_start
from wellcast.functions.rules import has_full_key
from wellcast.operators.panel import (
    PANEL_VALUES,
    PREPARED_VALUES,
    build_panel,
    compute_changes_by_well,
    fail_on_duplicates,
    select_filings_by_well,
    explode_adjacent_months,
    compute_prepared_changes,
    select_prepared_rows,
    find_duplicate_filings,
    split_upserts_and_deletes,
    filter_usable_filings,
    with_lags,
)
from wellcast.operators.revisions import (
    get_latest_filings,
    get_latest_updates,
    get_effective_updates,
    compute_restated_totals,
)
from wellcast.schema import FEED_ORDER, FILING_KEY, PANEL_KEY, SOURCE_COLUMNS
from wellcast.session import run_concurrently
from wellcast.sources.published import PublishedTable, publish
from wellcast.sources.tables import read_filings, read_table
from wellcast.workspace import materialize, materialize_dealt, resolve_output_dir


def duplicate_well_months(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """List every usable filing of a well-month that was filed more than once.

    With ``strict``, fail with a few examples if there is one.
    """
    filings = read_filings(spark, data_dir)
    if strict:
        fail_on_duplicates(filings)
    return find_duplicate_filings(filings)


def resolve_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the most recently loaded filing for each well and month to ``current``.

    Filings with a null well, year or month go to ``quarantine``.
    """
    output_dir = resolve_output_dir(spark, output_dir, "revisions")
    filings = read_filings(spark, data_dir)
    publish(filings.filter(~has_full_key()), f"{output_dir}/quarantine")
    return publish(get_latest_filings(filings), f"{output_dir}/current")


def merge_monthly_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rebuild: bool = False,
) -> DataFrame:
    """Upsert the feed into ``merged``, which holds one current filing per well and month.

    Each row records its ``outcome`` (kept, updated or inserted) and the update that wrote it.
    Updates with a null well, year or month go to ``quarantine``.
    """
    output_dir = resolve_output_dir(spark, output_dir, "merge")
    feed = read_table(spark, data_dir, "monthly_updates")
    table = PublishedTable(spark, f"{output_dir}/merged", month_start())

    def initialize_table() -> None:
        if rebuild or not table.exists():
            latest_filings = get_latest_filings(read_filings(spark, data_dir))
            null_feed_columns = [
                F.lit(None).cast(dict(feed.dtypes)[name]).alias(name)
                for name in FEED_ORDER
            ]
            table.replace(
                latest_filings.select(
                    *SOURCE_COLUMNS, *null_feed_columns, F.lit("kept").alias("outcome")
                )
            )

    updates, *_ = run_concurrently(
        spark,
        lambda: materialize(get_latest_updates(feed)),
        lambda: publish(feed.filter(~has_full_key()), f"{output_dir}/quarantine"),
        initialize_table,
    )
    table.upsert(
        get_effective_updates(table.read_keys(updates, FILING_KEY), updates), FILING_KEY
    )
    return table.read().drop("sent_at")


def refresh_monthly_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rebuild: bool = False,
) -> DataFrame:
    """Refresh ``monthly_totals`` and return the before and after totals of each affected month."""
    output_dir = resolve_output_dir(spark, output_dir, "totals")
    feed = read_table(spark, data_dir, "monthly_updates")
    filings = read_filings(spark, data_dir)
    table = PublishedTable(spark, f"{output_dir}/monthly_totals", month_start())
    if rebuild or not table.exists():
        totals = materialize(compute_restated_totals(filings, feed))
        table.replace(
            totals.filter("before.pozos > 0").select("anio", "mes", "before.*")
        )
    else:
        affected_filings = filings.filter(is_in_periods(table.periods_of(feed)))
        totals = materialize(compute_restated_totals(affected_filings, feed))

    affected_totals = totals.filter("is_touched")
    table.upsert(affected_totals.select("anio", "mes", "after.*"), ["anio", "mes"])
    return affected_totals.select(
        "anio",
        "mes",
        F.col("before.pozos").alias("pozos_before"),
        F.col("after.pozos").alias("pozos_after"),
        F.col("before.produccion_petroleo").alias("petroleo_before"),
        "after.produccion_petroleo",
        "after.produccion_gas",
        "after.produccion_agua",
    )


def refresh_training_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rebuild: bool = False,
) -> DataFrame:
    """Apply the feed to ``training_rows``, and return the rows inserted, updated or deleted.

    A correction affects its own month and, through the lag features, the following one. On a full
    build, the filings and feed are repartitioned by well once, and the only other shuffle is for
    writing the rows by month.
    """
    output_dir = resolve_output_dir(spark, output_dir, "panel-refresh")
    feed = filter_usable_filings(read_table(spark, data_dir, "monthly_updates"))
    updates = feed.select(*PANEL_KEY, *FEED_ORDER, *PANEL_VALUES)
    filings = read_filings(spark, data_dir)
    table = PublishedTable(spark, f"{output_dir}/training_rows", F.col("fecha"))
    if rebuild or not table.exists():
        panel = materialize_dealt(build_panel(select_filings_by_well(filings)))
        table.replace(
            select_prepared_rows(with_lags(panel)).select(*PANEL_KEY, *PREPARED_VALUES)
        )
        changes = compute_changes_by_well(panel, updates, FEED_ORDER)
    else:
        months = table.periods_of(explode_adjacent_months(updates))
        panel = build_panel(filings.filter(is_in_periods(months)))
        changes = materialize(compute_prepared_changes(panel, updates, FEED_ORDER))

    upserts, deletes = split_upserts_and_deletes(changes)
    table.upsert(upserts, PANEL_KEY, deleting=deletes)
    return changes
