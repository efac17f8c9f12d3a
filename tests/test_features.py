"""Tests for feature preparation, splitting, encoding and the artifacts saved for scoring."""

from datetime import date
from math import sqrt

import pytest
from pyspark.sql import functions as F

from tests.support import (
    make_filing,
    create_df,
    with_record_ids,
    read_output_rows,
    collect_tuples,
    write_table,
)
from wellcast.errors import BundleError, DataError
from wellcast.models.preprocessing import Preprocessing
from wellcast.operators.panel import prepare
from wellcast.operators.splits import (
    SPLITS,
    Cutoffs,
    PeriodLengths,
    find_cutoffs,
    random_split,
)
from wellcast.plans import features
from wellcast.sources.documents import PublishedDocument
from wellcast.sources.tables import read_filings


def create_months_df(spark, *months):
    return create_df(
        spark, [{"fecha": date(2024, month, 1)} for month in months], "fecha date"
    )


def test_lags_cross_year_boundary_but_not_gaps(spark):
    oil_by_month = {
        (2021, 12): 5.0,
        (2022, 1): -6.0,
        (2022, 2): 7.0,
        (2022, 3): None,
        (2022, 4): 9.0,
    }
    filings = [
        make_filing("a", *year_month, volume)
        for year_month, volume in oil_by_month.items()
    ]
    filings += [
        make_filing("b", 2021, 12, 1.0),
        make_filing("b", 2022, 1, 2.0),
        make_filing("b", 2021, 12, 3.0),
    ]
    prepared_df = prepare(create_df(spark, with_record_ids(filings), "produccion"))
    assert collect_tuples(prepared_df, "idpozo", "fecha", "prod_pet_lag1") == [
        ("a", date(2022, 2, 1), -6.0),
        ("b", date(2022, 1, 1), 3.0),
    ]


def test_missing_columns_are_reported_in_order(spark, data_dir):
    incomplete_df = create_df(spark, [], "produccion").drop("tef", "cuenca")
    incomplete_df.write.parquet(f"{data_dir}/produccion.parquet")
    with pytest.raises(DataError, match="missing: cuenca, tef$"):
        features.prepare_training_panel(spark, data_dir)


def test_failed_preparation_preserves_existing_output(spark, data_dir, output_dir):
    write_table(
        data_dir,
        "produccion",
        with_record_ids([make_filing("a", 2024, m, 1.0) for m in (1, 2)]),
    )
    features.prepare_training_panel(spark, data_dir, output_dir, strict=True)

    write_table(
        data_dir,
        "produccion",
        with_record_ids([make_filing("a", 2024, 2, -1.0)] * 9, first_id=3),
    )
    with pytest.raises(DataError, match="more than once") as exc_info:
        features.prepare_training_panel(spark, data_dir, output_dir, strict=True)
    assert str(exc_info.value).count("registro_id") == 5
    with pytest.raises(DataError, match="consecutive"):
        features.prepare_training_panel(spark, data_dir, output_dir)
    assert read_output_rows(spark, output_dir, "prepared").count() == 1


def test_periods_count_observed_months(spark):
    cutoffs = find_cutoffs(
        create_months_df(spark, 1, 2, 5, 6, 6, 9, 12), PeriodLengths(2, 1, 2)
    )
    assert cutoffs == Cutoffs(date(2024, 2, 1), date(2024, 6, 1), date(2024, 9, 1))


def test_each_period_requires_at_least_one_month(spark):
    with pytest.raises(DataError, match="needs 10 prepared months; found 9"):
        find_cutoffs(create_months_df(spark, *range(1, 10)))
    with pytest.raises(ValueError, match="at least one month"):
        PeriodLengths(calibration=0)


@pytest.mark.parametrize("test_months", [0, 2])
def test_holdout_rejects_empty_train_or_test_split(spark, data_dir, test_months):
    write_table(
        data_dir,
        "produccion",
        with_record_ids([make_filing("a", 2024, m, 1.0) for m in (1, 2, 3)]),
    )
    with pytest.raises(ValueError, match="aside"):
        features.split_future_holdout(spark, data_dir, test_months)


def test_writes_all_four_splits(spark, data_dir, output_dir):
    write_table(
        data_dir,
        "produccion",
        with_record_ids([make_filing("a", 2024, m, 1.0) for m in range(1, 8)]),
    )
    features.split_four_periods(spark, data_dir, output_dir, 1, 2, 1)
    months = [
        collect_tuples(read_output_rows(spark, output_dir, split), "mes")
        for split in SPLITS
    ]
    assert months == [[(2,), (3,)], [(4,)], [(5,), (6,)], [(7,)]]


def test_random_split_keeps_ratio_per_year_and_ignores_partitioning(spark, sample_dir):
    split_df = features.split_random(spark, sample_dir)
    filings_df = read_filings(spark, sample_dir).filter("prod_pet > 0")
    assert collect_tuples(split_df) == collect_tuples(
        filings_df.repartition(3).select("registro_id", random_split())
    )
    by_year = filings_df.join(split_df, "registro_id").groupBy("anio")
    for _, row_count, test_count in by_year.agg(
        F.count("*"), F.count_if(split_df.split == "test")
    ).collect():
        assert abs(test_count - row_count / 5) <= 1 + 2 * sqrt(row_count)


def test_preprocessing_is_fitted_on_training_period_only(spark, data_dir, output_dir):
    basins = ["b", "b", "a", None, "new", *["new"] * 7]
    days = [10.0, 21.0, None, *[31.0] * 9]
    filings = [
        make_filing(
            "w", 2024, month, 5.0, cuenca=basin, tef=tef, iny_agua=0.0, iny_gas=1.0
        )
        for month, (basin, tef) in enumerate(zip(basins, days), 1)
    ]
    write_table(data_dir, "produccion", with_record_ids(filings))
    features.encode_one_hot(spark, data_dir, output_dir)

    preprocessing = Preprocessing.load(spark, f"{output_dir}/preprocessing")
    assert (preprocessing.medians["tef_lag1"], preprocessing.modes["cuenca"]) == (
        15.5,
        "a",
    )
    vocabulary = collect_tuples(preprocessing.vocabulary.drop("count"))
    assert vocabulary == [("cuenca", "a", 0, 0), ("cuenca", "b", 1, 1)]
    rows = read_output_rows(spark, output_dir, "model_input").collect()
    vectors = {row.fecha.month: row.features.toArray().tolist() for row in rows}
    assert vectors[2] == [2, 5, 0, 1, 10, 0, 1]
    assert vectors[4] == [4, 5, 0, 1, 15.5, 1, 0]
    assert vectors[5] == [5, 5, 0, 1, 31, 0, 0]

    scoring_dir = f"{data_dir}/later"
    score_rows = [
        {"row_id": 1, "tef_lag1": float("inf")},
        {"row_id": 2, "tef_lag1": -1.0, "cuenca": ""},
    ]
    write_table(scoring_dir, "score_rows", score_rows * 2)
    encoded_df = features.apply_stored_preprocessing(spark, scoring_dir, output_dir)
    actual = collect_tuples(
        encoded_df,
        "row_id",
        "tef_lag1",
        "provincia_code",
        "cuenca_code",
        "active_slots",
    )
    assert actual == [(1, 15.5, -1, 0, [0]), (2, -1.0, -1, -1, [])]
    document = PublishedDocument(spark, f"{output_dir}/preprocessing/fill_values")
    document.publish(document.read() | {"medians": {"mes": 1.0}})
    with pytest.raises(BundleError, match="lacks: prod_pet_lag1"):
        features.apply_stored_preprocessing(spark, scoring_dir, output_dir)


def test_rolling_features_skip_missing_months(spark, data_dir):
    monthly_oil = [(2023, 8, 1.0), (2023, 10, -4.0), (2023, 12, 12.0), (2024, 1, 100.0)]
    write_table(
        data_dir,
        "produccion",
        with_record_ids([make_filing("", *record) for record in monthly_oil]),
    )
    rolling_df = features.rolling_production_features(spark, data_dir, spans=[3, 6])
    assert collect_tuples(rolling_df.drop("fecha")) == [
        ("", 100.0, None, -4.0, 2, 4.0, 3, 3.0)
    ]
