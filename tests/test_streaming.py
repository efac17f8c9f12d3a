"""Streams end up with the batch result, whenever rows arrive and wherever a run is cut short."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_matches_sql,
    make_filing,
    with_record_ids,
    read_output_rows,
    read_table_rows,
    collect_tuples,
    write_table,
)
from wellcast.plans import analytics_sql, ingest
from wellcast.sources.documents import PublishedDocument
from wellcast.streaming import filings, filings_sql, forecasts, forecasts_sql
from wellcast.streaming.runner import Pace

# Each stream, its result once all has arrived, and the tables that arrive bit by bit.
STREAMS = {
    filings.stream_ingest_csv_files: (filings_sql.INGESTED_FILES, "csv_lines"),
    filings.stream_upsert_updates: (filings_sql.CURRENT_UPDATES, "monthly_updates"),
    filings.stream_quality_monitor: (analytics_sql.QUALITY_VIEW, "produccion"),
    filings.stream_lag_features: (filings_sql.LAG_FEATURES, "produccion"),
    forecasts.stream_forecast_errors: (
        forecasts_sql.MONTHLY_ERRORS,
        "produccion",
        "forecast_log",
    ),
    forecasts.stream_category_drift: (forecasts_sql.WEEKLY_LABEL_DRIFT, "score_rows"),
}


def make_forecast(oil, month=1):
    return {
        **make_filing("w", 2024, month, None),
        "forecast_id": 1,
        "modelo": "m",
        "predicha": oil,
    }


def split_into_two_batches(rows):
    """Rows dealt into two deliveries. The lines of a CSV file stay together."""
    if "file_name" not in rows[0]:
        return rows[::2], rows[1::2]
    return [
        [row for row in rows if (row["file_name"] < "o") == early]
        for early in (False, True)
    ]


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_a_stream_survives_a_stop_after_each_of_its_writes(
    spark, awkward_dir, data_dir, output_dir, monkeypatch, job
):
    statement, *tables = STREAMS[job]
    deliveries = {
        name: split_into_two_batches(read_table_rows(awkward_dir, name))
        for name in tables
    }
    if "produccion" not in tables:
        write_table(data_dir, "produccion", read_table_rows(awkward_dir, "produccion"))
    for name, (first, _) in deliveries.items():
        write_table(data_dir, name, first)
    job(spark, data_dir, output_dir)
    for name, (_, second) in deliveries.items():
        write_table(data_dir, name, second)

    publish = PublishedDocument.publish
    stopped_after = set()

    def publish_and_stop_once(document, *args, **options):
        publish(document, *args, **options)
        if document.folder not in stopped_after:
            stopped_after.add(document.folder)
            raise InterruptedError("simulated stop")

    monkeypatch.setattr(PublishedDocument, "publish", publish_and_stop_once)
    for _ in Path(output_dir).glob("*/_manifest"):
        with pytest.raises(StreamingQueryException, match="simulated stop"):
            job(spark, data_dir, output_dir)
    assert_matches_sql(job(spark, data_dir, output_dir), statement, data_dir)


def test_late_filings_and_revisions_repair_lags(spark, data_dir, output_dir):
    def after_arrival_of(first_id, *months_and_oil):
        rows = [make_filing("a", 2024, month, oil) for month, oil in months_and_oil]
        write_table(data_dir, "produccion", with_record_ids(rows, first_id))
        features = filings.stream_lag_features(spark, data_dir, output_dir)
        return collect_tuples(features, "fecha", "prod_pet_lag1")

    february = date(2024, 2, 1)
    march = date(2024, 3, 1)
    assert after_arrival_of(10, (1, 1.0), (3, 3.0)) == []
    assert after_arrival_of(1, (2, 2.0), (1, 99.0)) == [(february, 1.0), (march, 2.0)]
    assert after_arrival_of(20, (2, -2.0)) == [(march, -2.0)]


def test_a_file_counts_however_long_ago_it_was_written(spark, data_dir, output_dir):
    folder = Path(data_dir, "produccion.parquet")
    write_table(
        data_dir, "produccion", with_record_ids([make_filing("a", 2024, 1, 1.0)])
    )
    filings.stream_quality_monitor(spark, data_dir, output_dir)
    known = set(folder.iterdir())
    write_table(
        data_dir,
        "produccion",
        with_record_ids([make_filing("b", 2024, 1, 1.0)], first_id=2),
    )
    [late] = set(folder.iterdir()) - known
    os.utime(late, (1e9, 1e9))
    audit = filings.stream_quality_monitor(spark, data_dir, output_dir)
    assert collect_tuples(audit, "cantidad_pozos") == [(2,)]


def test_a_running_stream_picks_up_new_files(spark, data_dir, output_dir):
    def wait_for_audit(version):
        deadline = time.monotonic() + 120
        while (
            PublishedDocument(spark, f"{output_dir}/audit/_manifest").version()
            < version
        ):
            assert time.monotonic() < deadline
            time.sleep(0.2)

    write_table(
        data_dir, "produccion", with_record_ids([make_filing("a", 2024, 1, 1.0)])
    )
    with ThreadPoolExecutor(1) as pool:
        pace = Pace(every="1 second")
        running = pool.submit(
            filings.stream_quality_monitor, spark, data_dir, output_dir, pace
        )
        try:
            wait_for_audit(1)
            write_table(
                data_dir,
                "produccion",
                with_record_ids([make_filing("b", 2024, 1, 1.0)], first_id=2),
            )
            wait_for_audit(2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_tuples(running.result(), "cantidad_pozos") == [(2,)]


def test_rejected_updates_are_quarantined_with_their_reason(
    spark, awkward_dir, output_dir
):
    filings.stream_upsert_updates(spark, awkward_dir, output_dir)
    expected = """
        select update_id, case when idpozo is null or anio is null or mes is null then 'missing_key'
                               when mes not between 1 and 12 then 'mes_range'
                               when tef < 0 then 'tef_negative' end as reason
        from monthly_updates where reason is not null"""
    quarantine = read_output_rows(spark, output_dir, "quarantine")
    assert_matches_sql(quarantine.select("update_id", "reason"), expected, awkward_dir)


def test_arriving_csv_files_extend_a_loaded_table(spark, tmp_path, output_dir):
    for folder, name, oil in [("archive", "z.csv", 1), ("inbox", "a.csv", 2)]:
        (tmp_path / folder).mkdir()
        (tmp_path / folder / name).write_text(
            f"idpozo,anio,mes,prod_pet\nw,2024,1,{oil}\n"
        )
    ingest.load_production_table(spark, str(tmp_path / "archive"), output_dir)
    files = filings.stream_ingest_csv_files(spark, str(tmp_path / "inbox"), output_dir)
    assert collect_tuples(files) == [("a.csv", 1, 0, 2.0), ("z.csv", 1, 0, 1.0)]
    in_load_order = (
        read_output_rows(spark, output_dir, "produccion")
        .orderBy("registro_id")
        .collect()
    )
    assert [row.file_name for row in in_load_order] == ["z.csv", "a.csv"]


def test_streams_follow_a_loaded_table(
    spark, tmp_path, data_dir, output_dir, monkeypatch
):
    def deliver(folder, *months):
        (tmp_path / folder).mkdir()
        lines = "".join(f"w,2024,{month},{month}\n" for month in months)
        (tmp_path / folder / f"{folder}.csv").write_text(
            f"idpozo,anio,mes,prod_pet\n{lines}"
        )
        return str(tmp_path / folder)

    def audit():
        counts = filings.stream_quality_monitor(spark, data_dir, output_dir)
        return collect_tuples(counts, "mes", "cantidad_registros", "cantidad_pozos")

    archive = deliver("archive", 1, 2)
    ingest.load_production_table(spark, archive, data_dir)
    assert audit() == [(1, 1, 1), (2, 1, 1)]
    monkeypatch.setattr("wellcast.sources.published.MAX_FOLDERS_PER_PERIOD", 1)
    filings.stream_ingest_csv_files(spark, deliver("inbox", 2, 3), data_dir)
    assert audit() == [(1, 1, 1), (2, 2, 1), (3, 1, 1)]
    write_table(data_dir, "forecast_log", [make_forecast(5.0, month=3)])
    errors = forecasts.stream_forecast_errors(spark, data_dir)
    assert collect_tuples(errors, "mes", "mae") == [(3, 2.0)]
    ingest.load_production_table(spark, archive, data_dir)
    with pytest.raises(StreamingQueryException, match="loaded anew"):
        audit()


def test_a_stream_without_input_fails_at_once(spark, data_dir):
    with pytest.raises(FileNotFoundError, match="no table produccion"):
        filings.stream_lag_features(spark, data_dir)


def test_a_corrected_typo_leaves_no_trace_in_the_errors(spark, data_dir, output_dir):
    write_table(
        data_dir,
        "forecast_log",
        [make_forecast(5.0), {**make_forecast(5.0), "idpozo": "v"}],
    )
    write_table(
        data_dir,
        "produccion",
        with_record_ids([make_filing("v", 2024, 1, 5.25)], first_id=0),
    )
    for number, oil in enumerate((1e15, 5.25), start=1):
        write_table(
            data_dir,
            "produccion",
            with_record_ids([make_filing("w", 2024, 1, oil)], first_id=number),
        )
        errors = forecasts.stream_forecast_errors(spark, data_dir, output_dir)
    assert collect_tuples(errors, "registros", "mae", "rmse") == [(2, 0.25, 0.25)]
