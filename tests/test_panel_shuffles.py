"""Test that the panel and lags share one shuffle of the wide filings and handle skewed wells."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.support import (
    make_filing,
    create_df,
    with_record_ids,
    get_physical_plan,
    read_output_rows,
    collect_tuples,
    write_table,
)
from wellcast.operators import skew
from wellcast.operators.panel import (
    repartition_by_well,
    select_filings_by_well,
    prepare,
)
from wellcast.plans import features, updates
from wellcast.schema import PANEL_KEY


@pytest.fixture
def materialized_plans(spark, monkeypatch):
    """Capture the physical plan of each checkpointed DataFrame, in call order."""
    df_class = type(spark.range(0))
    plans = []
    original_checkpoint = df_class.checkpoint

    def checkpoint_spy(df):
        plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_spy)
    return plans


@pytest.fixture(
    params=[skew.HOT_KEY_ROWS, 4, 0], ids=["none_hot", "some_hot", "all_hot"]
)
def hot_wells(request, monkeypatch):
    monkeypatch.setattr(skew, "PROBE_FRACTION", 1.0)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", request.param)


def make_edge_case_filings():
    """Build synthetic filings with nulls (keys, values, record IDs), empty strings and duplicates."""
    rows_with_ids = with_record_ids(
        [
            make_filing("a", 2024, 1, 9.0, tef=31.0),
            make_filing("a", 2024, 1, -1.0),
            make_filing("a", 2024, 2, 8.0, cuenca="revised away"),
            make_filing("a", 2024, 2, 2.0, tef=28.0),
            make_filing("a", 2024, 2, None, cuenca="no oil"),
            make_filing("a", 2024, 3, 3.0, cuenca=""),
            make_filing("a", 2024, 13, 1.0),
            make_filing("a", None, 4, 1.0),
            *[
                make_filing(well, 2024, month, 5.0)
                for well in ("", None)
                for month in (1, 2)
            ],
        ]
    )
    return [
        *rows_with_ids,
        *rows_with_ids,
        make_filing("a", 2024, 3, 7.0),
        make_filing("a", 2024, 4, 4.0),
    ]


def test_imputation_shuffles_and_sorts_filings_once(
    spark, sample_dir, materialized_plans
):
    features.impute_features(spark, sample_dir)
    [plan] = [plan for plan in materialized_plans if "produccion" in plan]
    assert plan.count(") Exchange") == 1
    assert plan.count(") Sort\n") == 1


def test_repartitioning_by_well_preserves_prepared_edge_cases(spark, hot_wells):
    filings_df = create_df(spark, make_edge_case_filings(), "produccion")
    prepared_df = prepare(select_filings_by_well(filings_df))
    assert collect_tuples(prepared_df) == collect_tuples(prepare(filings_df))
    assert collect_tuples(
        prepared_df, *PANEL_KEY, "prod_pet", "prod_pet_lag1", "tef_lag1", "cuenca"
    ) == [
        ("", date(2024, 2, 1), 5.0, 5.0, None, None),
        ("a", date(2024, 2, 1), 2.0, -1.0, None, None),
        ("a", date(2024, 3, 1), 3.0, 2.0, 28.0, ""),
    ]
    assert prepare(select_filings_by_well(create_df(spark, [], "produccion"))).isEmpty()


def test_repartition_deduplicates_hot_well_by_month(spark):
    id_col = F.col("id")
    filings_df = spark.range(200_000).select(
        F.when(id_col % 5 == 0, "hot").otherwise(id_col.cast("string")).alias("idpozo"),
        F.make_date(F.lit(2024), id_col % 12 + 1, F.lit(1)).alias("fecha"),
        id_col,
    )
    repartitioned_df = repartition_by_well(filings_df, ["id"])
    assert repartitioned_df.count() == 160_000 + 12
    latest_ids = [(record_id,) for record_id in range(199_940, 200_000, 5)]
    assert collect_tuples(repartitioned_df.filter("idpozo = 'hot'"), "id") == latest_ids


def test_training_table_build_shuffles_filings_and_updates_once_each(
    spark, sample_dir, materialized_plans
):
    updates.refresh_training_panel(spark, sample_dir)
    assert [plan.count(") Exchange") for plan in materialized_plans] == [1, 1, 0]
    assert not any("Broadcast" in plan for plan in materialized_plans)
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    assert spark.conf.get("spark.sql.requireAllClusterKeysForCoPartition") == "true"


def test_edge_case_updates_apply_identically_to_new_and_existing_tables(
    spark, data_dir, output_dir, hot_wells
):
    def make_update(update_id, day, *filing_args):
        return {
            **make_filing(*filing_args),
            "update_id": update_id,
            "sent_at": day and datetime(2026, 1, day),
        }

    update_rows = [
        make_update(1, 9, "a", 2024, 2, -2.0),
        make_update(2, 8, "a", 2024, 2, 99.0),
        make_update(3, None, "a", 2024, 2, 98.0),
        make_update(4, None, "", 2024, 3, 6.0),
        make_update(5, 9, None, 2024, 3, 1.0),
        make_update(6, 9, "a", 2024, 3, None),
    ]
    write_table(data_dir, "produccion", make_edge_case_filings())
    write_table(data_dir, "monthly_updates", update_rows * 2)
    for _ in range(2):
        changes_df = updates.refresh_training_panel(spark, data_dir, output_dir)
        assert collect_tuples(
            changes_df, *PANEL_KEY, "outcome", "prod_pet", "prod_pet_lag1"
        ) == [
            ("", date(2024, 3, 1), "inserted", 6.0, 5.0),
            ("a", date(2024, 2, 1), "deleted", 2.0, -1.0),
            ("a", date(2024, 3, 1), "updated", 3.0, -2.0),
        ]
        rows = collect_tuples(
            read_output_rows(spark, output_dir, "training_rows"),
            "prod_pet",
            "prod_pet_lag1",
        )
        assert rows == [(3, -2), (5, 5), (6, 5)]


@pytest.mark.parametrize("empty", ["produccion", "monthly_updates"])
def test_training_table_builds_when_one_input_is_empty(
    spark, data_dir, output_dir, empty
):
    rows = with_record_ids(
        [make_filing("a", 2024, month, 1.0, update_id=month) for month in (1, 2)]
    )
    for name in ("produccion", "monthly_updates"):
        write_table(data_dir, name, [] if name == empty else rows)
    changes_df = updates.refresh_training_panel(spark, data_dir, output_dir)
    assert collect_tuples(changes_df, "outcome") == (
        [("inserted",)] if empty == "produccion" else []
    )
    assert collect_tuples(
        read_output_rows(spark, output_dir, "training_rows"), "fecha"
    ) == [(date(2024, 2, 1),)]
