"""Test view publishing, result ordering and performance-critical physical plans."""

import pytest

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_filing,
    with_record_ids,
    get_physical_plan,
    read_output_rows,
    collect_tuples,
    write_table,
)
from wellcast.operators.panel import prepare
from wellcast.operators.rollups import VIEWS
from wellcast.plans import analytics, analytics_sql, exploration, intervals
from wellcast.sources.tables import read_filings


@pytest.fixture
def small_dir(spark, data_dir):
    """Write filings for well a (north, with a revision), well b (south) and a null well id."""
    north = {
        "provincia": "N",
        "cuenca": "n",
        "empresa": "X",
        "prod_gas": 1.0,
        "profundidad": 900.0,
    }
    south = {
        "provincia": "S",
        "cuenca": "s",
        "empresa": "Y",
        "prod_gas": 8.0,
        "tef": 40.0,
    }
    oil_by_month = [(1, 10.0), (1, 20.0), (2, 30.0)]
    filings = [
        make_filing("a", 2024, month, oil, **north) for month, oil in oil_by_month
    ]
    filings += [
        make_filing("b", 2024, 1, 5.0, **south),
        make_filing("b", 2024, 2, None, **south),
    ]
    write_table(
        data_dir,
        "produccion",
        with_record_ids([*filings, make_filing(None, 2024, 2, -1.0)]),
    )
    return data_dir


def test_views_match_expected_values(spark, small_dir):
    assert collect_tuples(analytics.province_view(spark, small_dir)) == [
        (None, 0, -1.0, None, None, -1.0, None),
        ("N", 1, 60.0, 3.0, None, 20.0, 1.0),
        ("S", 1, 5.0, 16.0, None, 5.0, 8.0),
    ]
    monthly_rows = collect_tuples(analytics.monthly_view(spark, small_dir))
    assert [row[:4] for row in monthly_rows] == [
        (2024, 1, 35.0, 10.0),
        (2024, 2, 29.0, 9.0),
    ]
    quality_rows = collect_tuples(analytics.quality_view(spark, small_dir))
    assert quality_rows == [
        (2024, 1, 3, 2, 0, 0, 0, 1, 1),
        (2024, 2, 3, 2, 1, 1, 1, 1, 0),
    ]


def test_rankings_match_expected_values(spark, small_dir):
    companies = collect_tuples(analytics.top_companies(spark, small_dir))
    assert companies == [(1, "X", 60.0), (2, "Y", 5.0), (3, None, -1.0)]
    assert collect_tuples(analytics.top_provinces(spark, small_dir)) == [
        (1, "N", 60.0),
        (2, "S", 5.0),
    ]
    assert collect_tuples(analytics.deepest_wells(spark, small_dir)) == [
        (1, "a", 900.0)
    ]


def test_profiles_match_expected_values(spark, small_dir, output_dir):
    assert collect_tuples(exploration.well_history(spark, small_dir)) == [
        ("a", 3, 20, 30),
        ("b", 1, 5, 5),
    ]
    exploration.profile_overview(spark, small_dir, output_dir)
    preview = collect_tuples(
        read_output_rows(spark, output_dir, "preview"), "registro_id", "prod_pet"
    )
    assert preview == [(1, 10), (2, 20), (3, 30), (4, 5), (5, None)]
    exploration.naive_lag_audit(spark, small_dir, output_dir)
    assert collect_tuples(
        read_output_rows(spark, output_dir, "lag_counts"), "with_lag", "without_lag"
    ) == [(3, 2)]


def test_published_views_read_materialised_totals_in_new_session(
    spark, awkward_dir, output_dir
):
    analytics.publish_analytics_views(spark, awkward_dir, output_dir)
    new_session = spark.newSession()
    totals_df = analytics.open_analytics_views(new_session, output_dir)
    assert not any("produccion.parquet" in file for file in totals_df.inputFiles())
    for name, build_view in VIEWS.items():
        expected_df = build_view(read_filings(spark, awkward_dir))
        assert new_session.table(name).dtypes == expected_df.dtypes
        assert_same_rows(
            collect_tuples(new_session.table(name)), collect_tuples(expected_df)
        )


def test_catalog_views_are_replaceable_and_visible_across_sessions(
    spark, data_dir, output_dir
):
    for record_id in (1, 2):
        write_table(
            data_dir,
            "produccion",
            with_record_ids([make_filing("a", 2024, 1, 5.0)], first_id=record_id),
        )
        totals_df = analytics.publish_analytics_views(
            spark, data_dir, output_dir, database="boards"
        )
    assert_matches_sql(totals_df, analytics_sql.VIEW_CONTROL_TOTALS, data_dir)
    quality_df = spark.newSession().table("boards.vw_calidad_datos_mensual")
    assert collect_tuples(
        quality_df, "cantidad_pozos", "posibles_duplicados_pozo_mes"
    ) == [(1, 1)]


def test_well_averages_are_sorted_by_oil_descending(spark, data_dir):
    oil_by_well = {"a": 1.0, "b": None, "c": 3.0, "d": -1.0}
    write_table(
        data_dir,
        "produccion",
        with_record_ids([make_filing(w, 2024, 1, x) for w, x in oil_by_well.items()]),
    )
    wells = exploration.well_averages(spark, data_dir).collect()
    assert [row.idpozo for row in wells] == ["c", "a", "d", "b"]


def test_top_n_prunes_columns_and_avoids_global_sort(spark, sample_dir):
    plan = get_physical_plan(analytics.deepest_wells(spark, sample_dir))
    assert "ReadSchema: struct<idpozo:string,profundidad:double>" in plan
    assert "PushedFilters: [IsNotNull(profundidad)]" in plan
    assert "TakeOrderedAndProject" in plan


def test_prepare_aggregates_revisions_before_shuffle_and_prunes_columns(
    spark, sample_dir
):
    plan = get_physical_plan(
        prepare(read_filings(spark, sample_dir)).select("fecha", "prod_pet_lag1")
    )
    assert (
        "struct<registro_id:bigint,anio:int,mes:int,idpozo:string,prod_pet:double>"
        in plan
    )
    assert "partial_max_by" in plan
    assert plan.count(") Exchange") == 2


def test_applying_intervals_does_not_shuffle_forecast_log(spark, sample_dir):
    assert ") Exchange" not in get_physical_plan(
        intervals.apply_bundle_intervals(spark, sample_dir)
    )
