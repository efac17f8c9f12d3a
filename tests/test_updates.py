"""Tests for the outputs and idempotency of the incremental update jobs."""

from datetime import date, datetime

import pytest

from tests.support import (
    assert_matches_sql,
    make_filing,
    with_record_ids,
    get_physical_plan,
    read_output_rows,
    collect_tuples,
    write_table,
)
from wellcast.errors import DataError
from wellcast.functions.dates import UNDATED, is_in_periods, month_start
from wellcast.plans import updates, updates_sql
from wellcast.sources.published import PublishedTable
from wellcast.sources.tables import read_filings


def update(update_id, day, *filing_args):
    return {
        **make_filing(*filing_args),
        "update_id": update_id,
        "sent_at": datetime(2026, 1, day),
    }


@pytest.fixture
def fed_dir(spark, data_dir):
    history = [make_filing("a", 2024, month, 10.0 * month) for month in (1, 2, 3, 5, 6)]
    write_table(
        data_dir,
        "produccion",
        with_record_ids([make_filing("a", 2024, 1, 9.0), *history]),
    )
    write_table(
        data_dir,
        "produccion",
        with_record_ids([make_filing(None, 2024, 1, 7.0)], first_id=100),
    )
    update_rows = [
        update(1, 9, "a", 2024, 2, -2.0),
        update(2, 8, "a", 2024, 2, 99.0),
        update(3, 9, "a", 2024, 4, 40.0),
        update(4, 9, "a", None, 4, 1.0),
    ]
    write_table(data_dir, "monthly_updates", update_rows)
    return data_dir


def test_strict_mode_rejects_duplicate_well_months(spark, fed_dir):
    with pytest.raises(DataError, match="more than once"):
        updates.duplicate_well_months(spark, fed_dir, strict=True)


def test_quarantines_filings_with_null_keys(spark, fed_dir, output_dir):
    latest_df = updates.resolve_revisions(spark, fed_dir, output_dir)
    assert collect_tuples(latest_df, "mes", "prod_pet", "versions")[:2] == [
        (1, 10.0, 2),
        (2, 20.0, 1),
    ]
    assert collect_tuples(
        read_output_rows(spark, output_dir, "quarantine"), "registro_id"
    ) == [(100,)]


def test_merge_is_idempotent_and_ignores_stale_updates(spark, fed_dir, output_dir):
    initial_rows = collect_tuples(
        updates.merge_monthly_updates(spark, fed_dir, output_dir)
    )
    folders = PublishedTable(spark, f"{output_dir}/merged").folders()
    write_table(fed_dir, "monthly_updates", [update(5, 1, "a", 2024, 4, 0.0)])
    rerun_df = updates.merge_monthly_updates(spark, fed_dir, output_dir)

    assert collect_tuples(rerun_df) == initial_rows
    assert PublishedTable(spark, f"{output_dir}/merged").folders() == folders
    assert collect_tuples(
        rerun_df.filter("update_id > 0"), "mes", "prod_pet", "outcome"
    ) == [
        (2, -2.0, "updated"),
        (4, 40.0, "inserted"),
    ]
    assert collect_tuples(
        read_output_rows(spark, output_dir, "quarantine"), "update_id"
    ) == [(4,)]


def test_totals_refresh_rewrites_only_affected_partitions(spark, fed_dir, output_dir):
    def list_january_folders():
        return PublishedTable(spark, f"{output_dir}/monthly_totals").folders(
            ["2024-01-01"]
        )

    updates.refresh_monthly_totals(spark, fed_dir, output_dir)
    initial_folders = list_january_folders()
    write_table(fed_dir, "monthly_updates", [update(5, 10, "b", 2024, 6, 6.0)])
    restated_df = updates.refresh_monthly_totals(spark, fed_dir, output_dir)

    assert_matches_sql(restated_df, updates_sql.RESTATED_TOTALS, fed_dir)
    totals_df = read_output_rows(spark, output_dir, "monthly_totals")
    totals = collect_tuples(totals_df, "mes", "pozos", "produccion_petroleo")
    assert totals == [
        (1, 1, 10),
        (2, 1, -2),
        (3, 1, 30),
        (4, 1, 40),
        (5, 1, 50),
        (6, 2, 66),
    ]
    assert list_january_folders() == initial_folders != []


def test_correction_propagates_to_next_month_lag(spark, fed_dir, output_dir):
    for _ in range(2):
        changes_df = updates.refresh_training_panel(spark, fed_dir, output_dir)
        assert collect_tuples(changes_df, "fecha", "outcome", "prod_pet_lag1") == [
            (date(2024, 2, 1), "deleted", 10.0),
            (date(2024, 3, 1), "updated", -2.0),
            (date(2024, 4, 1), "inserted", 30.0),
            (date(2024, 5, 1), "inserted", 40.0),
        ]
        rows = collect_tuples(
            read_output_rows(spark, output_dir, "training_rows"),
            "prod_pet",
            "prod_pet_lag1",
        )
        assert rows == [(30, -2), (40, 30), (50, 40), (60, 50)]


def test_period_filter_uses_predicate_pushdown(spark, awkward_dir):
    filings_df = read_filings(spark, awkward_dir)
    filtered_df = filings_df.filter(
        is_in_periods(["2024-02-01", "2024-05-01", UNDATED])
    )
    [pushed_filters] = [
        line
        for line in get_physical_plan(filtered_df).splitlines()
        if "PushedFilters" in line
    ]
    assert "EqualTo(anio,2024)" in pushed_filters and "In(mes, [2,5])" in pushed_filters
    expected_filter = month_start().isNull() | month_start().isin(
        date(2024, 2, 1), date(2024, 5, 1)
    )
    assert collect_tuples(filtered_df, "registro_id") == collect_tuples(
        filings_df.filter(expected_filter), "registro_id"
    )
