"""Test that the error stream deduplicates filings once per batch and reads only months with forecasts."""

import pytest
from pyspark.sql import functions as F

from tests.support import (
    make_filing,
    with_record_ids,
    read_output_rows,
    collect_tuples,
    write_table,
)
from wellcast.operators.evaluation import filed_oil
from wellcast.sources.published import PublishedTable
from wellcast.streaming import forecasts


def forecast(well_id, year, month, predicted_oil, number=1):
    key = make_filing(well_id, year, month, None)
    return {**key, "forecast_id": number, "modelo": "m", "predicha": predicted_oil}


def test_each_filing_is_processed_once(spark, data_dir, output_dir, monkeypatch):
    read_count = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def count_reads(record_id):
        read_count.add(int(record_id is not None))
        return record_id

    def filed_oil_spy(batch_df):
        record_id = count_reads.asNondeterministic()("registro_id")
        return filed_oil(batch_df.withColumn("registro_id", record_id))

    monkeypatch.setattr(forecasts, "filed_oil", filed_oil_spy)
    write_table(data_dir, "forecast_log", [forecast("w", 2024, 1, 5.0)])
    for first_id, oil in [(1, 4.0), (11, 3.0)]:
        write_table(
            data_dir,
            "produccion",
            with_record_ids([make_filing("w", 2024, 1, oil)] * 10, first_id),
        )
        errors_df = forecasts.stream_forecast_errors(spark, data_dir, output_dir)
    assert collect_tuples(errors_df, "registros", "mae") == [(1, 2.0)]
    assert read_count.value == 20


def test_actuals_are_read_only_for_months_with_forecasts(
    spark, data_dir, output_dir, monkeypatch
):
    requested_periods = []
    original_read = PublishedTable.read

    def read_spy(table, periods=None):
        if table.path.endswith("/reals"):
            requested_periods.append(periods)
        return original_read(table, periods)

    def append_and_run_stream(table_name, rows):
        write_table(data_dir, table_name, rows)
        return collect_tuples(
            forecasts.stream_forecast_errors(spark, data_dir, output_dir), "mes", "mae"
        )

    monkeypatch.setattr(PublishedTable, "read", read_spy)
    write_table(data_dir, "forecast_log", [forecast("w", 2024, 2, 5.0)])
    for first_id, oil in [(1, 4.0), (3, 3.0)]:
        filings = with_record_ids(
            [make_filing("w", 2024, month, oil) for month in (1, 2)], first_id
        )
        assert append_and_run_stream("produccion", filings) == [(2, 5.0 - oil)]
    assert append_and_run_stream("forecast_log", [forecast("w", 2024, 1, 9.0)]) == [
        (1, 6.0),
        (2, 2.0),
    ]
    assert requested_periods == [["2024-02-01"], ["2024-01-01"]]


@pytest.mark.parametrize("late", [None, "forecast_log", "produccion"])
def test_edge_case_join_is_independent_of_arrival_order(
    spark, data_dir, output_dir, late
):
    # Synthetic edge cases: invalid months, very old dates, null join keys and ids, and duplicates.
    matched_keys = [("", 2024, 1), ("w", 2024, 13), ("w", 24, 1), ("w", 1000, 1)]
    keys = [*matched_keys, (None, 2024, 1), ("w", None, 1), ("w", 2024, None)]
    invalid_forecasts = [
        forecast("", 2024, 1, float("nan")),
        forecast("", 2024, 1, 9.0, number=None),
    ]
    tables = {
        "forecast_log": [*[forecast(*key, 5.0) for key in keys], *invalid_forecasts]
        * 2,
        "produccion": with_record_ids(
            [make_filing(*key, oil) for key in keys for oil in (1.0, 3.0, None)]
        )
        * 2,
    }
    for table_name, rows in tables.items():
        write_table(data_dir, table_name, [] if table_name == late else rows)
    if late:
        assert forecasts.stream_forecast_errors(spark, data_dir, output_dir).isEmpty()
        write_table(data_dir, late, tables[late])
    errors_df = forecasts.stream_forecast_errors(spark, data_dir, output_dir)
    assert collect_tuples(errors_df) == sorted(
        ("m", year, month, 2, 2.0, 2.0) for _, year, month in matched_keys
    )
    assert collect_tuples(read_output_rows(spark, output_dir, "reals"), "prod_pet") == [
        (3.0,)
    ] * len(matched_keys)
